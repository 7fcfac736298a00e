"""Finding and redacting credentials, by patterns and by how random a string's characters are.

Two character Markov chains are trained, one on random strings and one on ordinary identifiers. A
long token is a secret if the first explains it much better. Everything runs as SQL expressions,
and scanning shuffles nothing.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm import spans
from churnlab.llm.tables import bounded_sample


@dataclass(frozen=True)
class SecretRule:
    """A match of ``pattern`` is a secret if its ``group`` has ``min_chars`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# An assignment to a credential's name, a cloud access key, and a long hexadecimal number.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"
KINDS = (*(rule.kind for rule in RULES), RANDOM_KIND)

# The characters of both Base64 alphabets, and the tokens of them that the chains are asked about.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_ALPHABET_CLASS = "A-Za-z0-9+/_-"
CANDIDATE_PATTERN = f"[{_ALPHABET_CLASS}]{{16,}}"
_CODES = 128

# Everyday words of source code and paths, as prose alone does not teach what identifiers are like.
CODE_WORDS = """
    abstract access account adapter add address admin api application array async attribute auth
    base buffer build builder button by cache callback change check child class click client column
    com common component config connection container content context controller convert count create
    current data database default delete dialog display docs document download element enable error
    event exception execute export factory field file filter find format from function get global
    group handle header helper html http id image import index info init input instance interface
    item java json key label layout length lib library list listener load local log main manager map
    max message method min model module name network node null number object offset on option output
    package page parameter parse path platform process project property provider public python query
    queue read record reference register remove render request resource response result row save
    schema search select server service session set settings size source src start state static
    status storage stream string style support system table task template test text thread time
    timeout to type update url user utils validate value version view window with wrapper write xml
""".split()

# Characters that are repeated to draw a rule or to stand in for a key.
FILLERS = "-_+/0xX"

REDACTION = "[REDACTED]"


@dataclass(frozen=True)
class SecretScanner:
    """Finds what the rules match, and tokens with a log-likelihood ratio of ``min_bits`` a step.

    ``log_ratios`` holds, for each pair of ASCII codes, the binary logarithm of how much likelier
    the second follows the first in a random string than in an identifier.
    """

    log_ratios: tuple[float, ...]
    min_bits: float = 1.0

    @classmethod
    def fit(cls, samples: DataFrame) -> "SecretScanner":
        """Train both chains on ``sample`` strings and their boolean ``is_secret``.

        Null samples and labels are ignored. Unseen steps get half a count, so with no samples the
        chains are equal and only the rules find anything.
        """
        clean = F.regexp_replace("sample", f"[^{_ALPHABET_CLASS}]", "")
        steps = samples.filter(F.col("is_secret").isNotNull()).select(
            "is_secret", F.explode(spans.let(clean, _encode_bigrams)).alias("step")
        )
        # At most two rows for each pair of the alphabet's characters.
        counts, totals = Counter(), Counter()
        for is_secret, step, count in (
            steps.groupBy("is_secret", "step").count().collect()
        ):
            counts[is_secret, step] += count
            totals[is_secret, step // _CODES] += count

        def likelihood(is_secret: bool, step: int) -> float:
            total = totals[is_secret, step // _CODES] + len(ALPHABET) / 2
            return (counts[is_secret, step] + 0.5) / total

        ratios = (
            likelihood(True, step) / likelihood(False, step)
            for step in range(_CODES**2)
        )
        return cls(tuple(round(math.log2(ratio), 2) for ratio in ratios))

    def scan(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``secrets``: the ``kind``, ``start`` and ``end`` of each, in code points.

        They are ordered by start, and then as in ``KINDS``. Secrets of one kind never overlap.
        """
        return docs.select(
            "doc_id", spans.eval_once(self.secrets(F.col("text"))).alias("secrets")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """``docs`` with each stretch of secrets replaced by a marker. A null text stays null."""
        text = F.col("text")

        def without(secrets: Column) -> Column:
            between = spans.text_slices(
                text, spans.find_gaps(spans.merge_spans(secrets), F.length(text))
            )
            return F.when(
                F.size(secrets) > 0, F.array_join(between, REDACTION)
            ).otherwise(text)

        return docs.withColumn("text", spans.let(self.secrets(text), without))

    def secrets(self, text: Column) -> Column:
        """The secrets of a text. A random token that a rule also reports is left to the rule."""

        def in_order(ruled: Column, random: Column) -> Column:
            packed = F.array_except(_pack_spans(random), _pack_spans(F.flatten(ruled)))
            ranked = F.transform(
                F.array_append(ruled, _unpack_spans(packed)),
                lambda of_kind, rank: F.transform(
                    of_kind, lambda found: _to_sortable_span(found, rank)
                ),
            )
            return F.transform(
                F.sort_array(F.flatten(ranked)),
                lambda s: F.struct(
                    F.get(F.lit(list(KINDS)), s.rank).alias("kind"),
                    s.start.alias("start"),
                    s.end.alias("end"),
                ),
            )

        def of_text(valid: Column) -> Column:
            ruled = F.array(*[_rule_spans(valid, rule) for rule in RULES])
            random = _find_match_spans(
                valid,
                CANDIDATE_PATTERN,
                lambda token: self.bits(token) >= self.min_bits,
            )
            return spans.let(ruled, lambda found: in_order(found, random))

        return spans.let(F.make_valid_utf8(F.coalesce(text, F.lit(""))), of_text)

    def bits(self, token: Column) -> Column:
        """The mean log-likelihood ratio of the steps of a token of two or more characters."""
        table = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        total = F.aggregate(
            _encode_bigrams(token),
            F.lit(0.0),
            lambda sum_, step: sum_ + F.get(table, step),
        )
        return total / (F.length(token) - 1)


def build_training_samples(
    docs: DataFrame, max_documents: int = 2_000, max_words: int = 10_000
) -> DataFrame:
    """Training samples for a corpus that has none labelled by hand.

    From at most ``max_documents`` documents, ``max_words`` distinct words are taken. Those, and
    identifiers and paths composed of them and of words of source code, are ordinary, as are a few
    runs of filler characters. The words' digests, in the usual alphabets of keys, are random.
    """
    texts = bounded_sample(docs.select("doc_id", "text"), max_documents, "doc_id")
    plain_words = F.regexp_extract_all("text", F.lit(r"\b[A-Za-z][a-z]{2,39}\b"), 0)
    words = texts.select(F.explode(plain_words).alias("word")).distinct()
    words = words.orderBy(F.xxhash64("word")).limit(max_words)

    def code_word(*seed: Column) -> Column:
        choice = F.pmod(F.hash(*seed), F.lit(len(CODE_WORDS)))
        return F.get(F.split(F.lit(" ".join(CODE_WORDS)), " "), choice)

    seeded = words.select("word", F.xxhash64("word").alias("seed")).union(
        docs.sparkSession.range(max_words // 2).select(code_word(F.col("id")), "id")
    )
    word, seed = F.col("word"), F.col("seed")
    second = code_word(seed, F.lit(2))
    third = code_word(seed, F.lit(3))
    number = F.when(seed % 8 == 0, F.pmod(F.hash(seed), F.lit(2100)).cast("string"))
    ordinary = F.array(
        word,
        F.upper(word),
        F.concat_ws("", second, F.initcap(word), F.initcap(third), number),
        F.concat_ws("_", second, word, number, third),
        F.upper(F.concat_ws("_", word, second, number)),
        F.concat_ws("/", second, F.concat_ws("-", third, number, word)),
        F.repeat(
            F.get(F.lit(list(FILLERS)), F.pmod(F.hash(seed), F.lit(20 * len(FILLERS)))),
            16,
        ),
    )
    hexadecimal = F.sha2(seed.cast("string"), 256)
    base64 = F.base64(F.unhex(hexadecimal))
    alphanumeric = F.translate(base64, "+/", "")
    random = F.array(
        F.substring(hexadecimal, 1, 32),
        F.upper(F.substring(hexadecimal, 33, 16)),
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
        F.upper(F.substring(alphanumeric, 1, 20)),
        F.lower(F.substring(alphanumeric, 21, 20)),
    )
    both = F.explode(F.create_map(F.lit(False), ordinary, F.lit(True), random))
    return seeded.select(both.alias("is_secret", "samples")).select(
        F.explode("samples").alias("sample"), "is_secret"
    )


def _encode_bigrams(token: Column) -> Column:
    """Each pair of neighbouring ASCII characters, as one number."""
    return spans.let(
        F.transform(F.split(token, ""), lambda character: F.ascii(character)),
        lambda codes: F.transform(
            F.slice(codes, 2, F.size(codes)),
            lambda code, i: F.get(codes, i) * _CODES + code,
        ),
    )


def _rule_spans(text: Column, rule: SecretRule) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, rule.pattern, rule.group))
            >= rule.min_chars
        )

    return _find_match_spans(text, rule.pattern, is_long_enough)


def _find_match_spans(
    text: Column, pattern: str, accepts: Callable[[Column], Column]
) -> Column:
    """The spans of those leftmost matches that are accepted.

    SQL gives the matches and the text between them, but no offsets; these are their running length.
    """

    def accepted_spans(matches: Column) -> Column:
        before = F.slice(F.split(text, pattern), 1, F.size(matches))
        steps = F.zip_with(
            before, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        placed = F.zip_with(
            spans.cumulative_sum(steps),
            matches,
            lambda end, match: F.when(
                accepts(match), spans.span(end - F.length(match), end)
            ),
        )
        accepted = F.filter(placed, lambda found: found.isNotNull())
        return F.when(F.exists(matches, accepts), accepted).otherwise(F.array())

    return spans.let(F.regexp_extract_all(text, F.lit(pattern), 0), accepted_spans)


def _to_sortable_span(found: Column, rank: Column) -> Column:
    return F.struct(
        found.start.alias("start"), rank.alias("rank"), found.end.alias("end")
    )


def _pack_spans(found: Column) -> Column:
    """Spans as single numbers, which array functions hash; structs they compare pair by pair."""
    return F.transform(found, lambda s: F.shiftleft(s.start.cast("long"), 32) + s.end)


def _unpack_spans(numbers: Column) -> Column:
    return F.transform(
        numbers,
        lambda n: spans.span(F.shiftright(n, 32).cast("int"), (n % 2**32).cast("int")),
    )
