"""Normalize JSON chat records from different dataset layouts into canonical turns.

Each record's nested field paths are hashed into a schema fingerprint, which selects a declared
layout. The layout maps source fields to roles and texts. To support a new dataset, add a layout.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.spans import let, eval_once

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

# Dataset-specific aliases for the three canonical roles.
ROLE_ALIASES = {
    "system": ("system", "developer"),
    "user": ("user", "human", "prompter"),
    "assistant": ("assistant", "gpt", "bot", "model", "chatbot"),
}


@dataclass(frozen=True)
class Turn:
    """Maps the field at ``path`` (dot notation for nested fields) to one turn with a fixed role.

    A non-empty ``addition`` field is appended after a blank line. If the field is missing or null,
    an ``optional`` turn is omitted and a required turn gets empty text.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Return a mapping from each field path to whether it is required."""
        return {self.path: not self.optional} | (
            {self.addition: False} if self.addition else {}
        )

    def turns(self, record: Column) -> Column:
        text = _extract_text(record, self.path)
        if self.addition:
            text = F.concat_ws(
                "\n\n", text, F.nullif(_extract_text(record, self.addition), F.lit(""))
            )
        turn = F.array(_build_turn(F.lit(self.role), text))
        return (
            F.when(text.isNull(), F.array()).otherwise(turn) if self.optional else turn
        )


@dataclass(frozen=True)
class Messages:
    """Maps each object in the array at ``path`` to a turn, using its ``role`` and ``text`` fields.

    The text may be an array of content parts, at least one of which has a ``text`` field. The parts
    are then joined with newlines, and those without the field (e.g. images) are serialized as JSON.
    """

    path: str
    role: str
    text: str

    def paths(self) -> dict[str, bool]:
        """Return a mapping from each field path to whether it is required."""
        return {f"{self.path}[].{self.role}": True, f"{self.path}[].{self.text}": True}

    def turns(self, record: Column) -> Column:
        messages = F.try_variant_get(record, f"$.{self.path}", "array<variant>")
        return F.transform(
            messages,
            lambda message: _build_turn(
                _normalize_role(_extract_text(message, self.role)),
                _extract_content(message, self.text),
            ),
        )


@dataclass(frozen=True)
class Exchanges:
    """Maps each text pair in the optional array at ``path`` to a user and an assistant turn.

    If the value is neither null nor an array of pairs, the record's turns are null.
    """

    path: str

    def paths(self) -> dict[str, bool]:
        """Return a mapping from each field path to whether it is required."""
        return {self.path: False}

    def turns(self, record: Column) -> Column:
        def pair_to_turns(pair: Column) -> Column:
            return F.array(
                _build_turn(F.lit("user"), pair[0]),
                _build_turn(F.lit("assistant"), pair[1]),
            )

        pairs = F.try_variant_get(record, f"$.{self.path}", "array<array<string>>")
        all_pairs_valid = F.forall(pairs, lambda pair: F.array_size(pair) == 2)
        return F.when(_extract_text(record, self.path).isNull(), F.array()).when(
            all_pairs_valid, F.flatten(F.transform(pairs, pair_to_turns))
        )


@dataclass(frozen=True)
class Layout:
    """A named mapping from source fields to turns. Turns are emitted in the order of ``parts``."""

    name: str
    parts: Sequence[Turn | Messages | Exchanges]

    def paths(self) -> dict[str, bool]:
        """Return a mapping from each field path, across all parts, to whether it is required."""
        return {
            path: required
            for part in self.parts
            for path, required in part.paths().items()
        }

    def fingerprints(self) -> list[str]:
        """Return one schema fingerprint per combination of optional fields."""
        required = [path for path, is_required in self.paths().items() if is_required]
        optional = [
            path for path, is_required in self.paths().items() if not is_required
        ]
        optional_subsets = chain(
            *(combinations(optional, n) for n in range(len(optional) + 1))
        )
        joined_paths = (
            "\n".join(sorted([*required, *subset])) for subset in optional_subsets
        )
        return [hashlib.sha256(paths.encode()).hexdigest() for paths in joined_paths]


_SYSTEM = Turn("system", "system", optional=True)

# Optional system prompt and history that precede the single exchange in a flat record.
_PREFIX_PARTS = (_SYSTEM, Exchanges("history"))

LAYOUTS = (
    Layout("messages", [_SYSTEM, Messages("messages", "role", "content")]),
    Layout("conversations", [_SYSTEM, Messages("conversations", "from", "value")]),
    Layout("dialog", [Messages("dialog.turns", "author.role", "text")]),
    Layout(
        "completion",
        [*_PREFIX_PARTS, Turn("user", "prompt"), Turn("assistant", "completion")],
    ),
    Layout(
        "response",
        [*_PREFIX_PARTS, Turn("user", "prompt"), Turn("assistant", "response")],
    ),
    Layout(
        "question",
        [
            *_PREFIX_PARTS,
            Turn("user", "question", "context"),
            Turn("assistant", "answer"),
        ],
    ),
    Layout(
        "instruction",
        [
            *_PREFIX_PARTS,
            Turn("user", "instruction", "input"),
            Turn("assistant", "output"),
        ],
    ),
)


def normalize_conversations(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record`` and return ``conv_id``, ``fingerprint``, ``layout`` and ``turns``.

    The fingerprint ignores field order and fields not declared by any layout, such as IDs and
    metadata. Null roles and texts become empty strings, and non-string texts are serialized as
    JSON. Role aliases are mapped to canonical roles; unknown roles are left unchanged.

    Records that are null, are not JSON objects, contain duplicate keys or match no layout get a
    null layout and null turns. Use :func:`field_paths` to inspect them.
    """
    layout_entries = [
        (key, layout.name) for layout in layouts for key in layout.fingerprints()
    ]
    if len(dict(layout_entries)) < len(layout_entries):
        raise ValueError("Two layouts accept the same set of fields.")
    declared_paths = sorted({path for layout in layouts for path in layout.paths()})
    max_depth = max(path.count(".") + path.count("[]") for path in declared_paths) + 1

    record = F.col("record")
    paths = F.array_intersect(field_paths(record, max_depth), F.lit(declared_paths))
    fingerprint = F.sha2(F.array_join(paths, "\n"), 256)
    layout_by_fingerprint = F.create_map(
        *[F.lit(value) for pair in layout_entries for value in pair]
    )
    turn_exprs = [
        F.when(
            F.col("layout") == layout.name,
            F.concat(*[p.turns(record) for p in layout.parts]),
        )
        for layout in layouts
    ]
    return (
        records_df.select(
            "conv_id", eval_once(F.try_parse_json("record")).alias("record")
        )
        .select("*", eval_once(fingerprint).alias("fingerprint"))
        .withColumn("layout", F.try_element_at(layout_by_fingerprint, "fingerprint"))
        .select(
            "conv_id",
            "fingerprint",
            "layout",
            F.coalesce(*turn_exprs).cast(TURNS_SCHEMA).alias("turns"),
        )
    )


def field_paths(record: Column, max_depth: int) -> Column:
    """Return a variant's sorted field paths (e.g. ``messages[].role``) up to ``max_depth`` levels."""
    stripped_paths = F.transform(
        _nested_field_paths(record, max_depth), lambda p: F.substr(p, F.lit(2))
    )
    return F.sort_array(stripped_paths)


def _nested_field_paths(value: Column, depth: int) -> Column:
    empty_paths = F.array().cast("array<string>")
    if depth == 0:
        return empty_paths

    def expand_paths(prefix: Column, child: Column) -> Column:
        child_paths = F.transform(
            _nested_field_paths(child, depth - 1), lambda path: F.concat(prefix, path)
        )
        return F.concat(F.array(prefix), child_paths)

    fields = F.map_entries(value.try_cast("map<string, variant>"))
    object_paths = F.transform(
        fields, lambda f: expand_paths(F.concat(F.lit("."), f.key), f.value)
    )
    array_paths = F.transform(
        value.try_cast("array<variant>"), lambda item: expand_paths(F.lit("[]"), item)
    )
    return F.coalesce(
        F.array_distinct(F.flatten(F.coalesce(object_paths, array_paths))), empty_paths
    )


def _extract_text(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _extract_content(message: Column, path: str) -> Column:
    parts = F.try_variant_get(message, f"$.{path}", "array<variant>")
    has_text = F.exists(parts, lambda part: _extract_text(part, "text").isNotNull())
    lines = F.transform(
        parts, lambda part: F.coalesce(_extract_text(part, "text"), part.cast("string"))
    )
    return F.when(has_text, F.array_join(lines, "\n")).otherwise(
        _extract_text(message, path)
    )


def _build_turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


def _normalize_role(raw_role: Column) -> Column:
    pairs = [
        (alias, role) for role, aliases in ROLE_ALIASES.items() for alias in aliases
    ]
    role_by_alias = F.create_map(*[F.lit(value) for pair in pairs for value in pair])
    return let(
        raw_role,
        lambda name: F.coalesce(F.try_element_at(role_by_alias, F.lower(name)), name),
    )
