"""Parse the operating system from user agent strings.

Models use an exact lookup on the first platform token, which keeps unknown systems distinct.
Reports use ordered substring rules on the full platform string, which also cover unusual agents.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Platform token -> (operating system family, version).
KNOWN_PLATFORMS = {
    "Macintosh": ("Mac", "Mac"),
    "iPhone": ("Mac", "iPhone"),
    "iPad": ("Mac", "iPad"),
    "Windows NT 5.1": ("Windows", "Windows XP"),
    "Windows NT 6.0": ("Windows", "Windows Vista"),
    "Windows NT 6.1": ("Windows", "Windows 7"),
    "Windows NT 6.2": ("Windows", "Windows 8.0"),
    "Windows NT 6.3": ("Windows", "Windows 8.1"),
    "compatible": ("Windows", "Windows 7"),
    "X11": ("Linux", "Linux"),
}

# Platform substring -> family or version. The first matching rule wins.
FAMILY_RULES = {
    "Macintosh": "Mac",
    "iPhone": "Mac",
    "iPad": "Mac",
    "Windows": "Windows",
    "X11": "Linux",
}
VERSION_RULES = {
    "Macintosh": "Mac",
    "iPhone": "iPhone",
    "iPad": "iPad",
    "Windows NT 5.1": "Windows XP",
    "Windows NT 6.0": "Windows Vista",
    "Windows NT 6.1": "Windows 7",
    "Windows NT 6.2": "Windows 8",
    "Windows NT 6.3": "Windows 8.1",
    "X11": "Linux",
}


def extract_platform(user_agent: Column) -> Column:
    """Extract the text between the first ``(`` and the next ``)``; empty if there is no match."""
    return F.regexp_extract(user_agent, r"^[^(]*+\(([^)]*+)\)", 1)


def os_token(platform: Column) -> Column:
    """Return the part of the platform string before the first semicolon."""
    return F.substring_index(platform, ";", 1)


def lookup_os_family(token: Column) -> Column:
    """Map a token to its OS family, leaving unknown tokens unchanged."""
    return _recode(token, {key: family for key, (family, _) in KNOWN_PLATFORMS.items()})


def lookup_os_version(token: Column) -> Column:
    """Map a token to its OS version, leaving unknown tokens unchanged."""
    return _recode(
        token, {key: version for key, (_, version) in KNOWN_PLATFORMS.items()}
    )


def classify_os_family(platform: Column) -> Column:
    """Return the OS family of the first matching rule, falling back to the platform string."""
    return _classify(platform, FAMILY_RULES)


def classify_os_version(platform: Column) -> Column:
    """Return the OS version of the first matching rule, falling back to the platform string."""
    return _classify(platform, VERSION_RULES)


def _recode(text: Column, mapping: Mapping[str, str]) -> Column:
    lookup = F.create_map(*[F.lit(part) for entry in mapping.items() for part in entry])
    return F.coalesce(F.try_element_at(lookup, text), text)


def _classify(text: Column, rules: Mapping[str, str]) -> Column:
    return F.coalesce(
        *[F.when(text.contains(substr), label) for substr, label in rules.items()], text
    )
