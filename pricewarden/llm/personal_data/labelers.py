"""Candidate span extraction and labeling functions, computed per row with column expressions."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    concat_ws,
    crc32,
    flatten,
    floor,
    least,
    left,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from pricewarden.functions.numeric import bind_once, null_to_zero
from pricewarden.llm.columns import exclusive_scan
from pricewarden.llm.personal_data import gazetteers
from pricewarden.llm.personal_data.kinds import (
    ANY_TEXT,
    MODEL_BASED_KINDS,
    EntityKind,
    any_word_pattern,
)

LABELERS = (
    "strict_pattern",
    "checksum",
    "gazetteer",
    "context_before",
    "context_after",
)

_CONTEXT_CHARACTERS = 24
_LENGTH_STEP, _LENGTH_LEVELS = 6, 6
# Patterns for the text immediately before and after a span. No match is encoded as category 0.
_LEFT_CONTEXT_PATTERNS = (r"""[:="'] ?\z""", r"[\p{L}0-9] \z")
_RIGHT_CONTEXT_PATTERNS = (r"""^["',.;]""", r"^ [\p{L}0-9]")
# A word shape collapses each run of uppercase letters, lowercase letters or digits to one character.
_WORD_SHAPES = {r"\p{Lu}++": "A", r"\p{Ll}++": "a", "[0-9]++": "9"}
_FIRST_WORD = r"([\p{L}0-9]++)"
_LAST_WORD = r"([\p{L}0-9]++)[^\p{L}0-9]*+\z"
HASH_BUCKETS = 1024
FEATURE_CARDINALITIES = (
    _LENGTH_LEVELS,
    len(_LEFT_CONTEXT_PATTERNS) + 1,
    len(_RIGHT_CONTEXT_PATTERNS) + 1,
    *[HASH_BUCKETS] * 4,
)


def candidates(text: Column, kinds: Sequence[EntityKind]) -> Column:
    """Return an array of candidate spans, each with its ``kind``, ``value``, context and offsets."""

    def extract_matches(kind: EntityKind) -> Column:
        values = regexp_extract_all(text, lit(kind.pattern), 0).alias("values")
        gaps = split(text, kind.pattern).alias("gaps")
        found = struct(lit(kind.name).alias("kind"), values, gaps)
        return when(text.rlike(kind.pattern), found)

    groups = []
    for trigger in dict.fromkeys(kind.trigger for kind in kinds):
        found = array(
            *(extract_matches(kind) for kind in kinds if kind.trigger == trigger)
        )
        groups.append(
            found if trigger == ANY_TEXT else when(text.rlike(trigger), found)
        )
    matches = array_compact(flatten(array_compact(array(*groups))))
    return flatten(transform(matches, _matches_to_candidates))


def select_by_kind(candidate: Column, values_by_kind: Mapping[str, Column]) -> Column:
    """Return the value for the candidate's kind, or null. Only the matching branch is evaluated."""
    return coalesce(
        *(when(candidate.kind == name, value) for name, value in values_by_kind.items())
    )


def votes(candidate: Column) -> Column:
    """Return one vote per labeler: 1 for PII, -1 for non-PII, 0 to abstain."""

    def apply_check(field: str, check: Callable[[Any], Column]) -> Column:
        """Apply ``check`` to the ``field`` setting of the candidate's kind; return null if unset."""
        settings = {kind.name: getattr(kind, field) for kind in MODEL_BASED_KINDS}
        return select_by_kind(
            candidate,
            {name: check(setting) for name, setting in settings.items() if setting},
        )

    def to_vote(passed: Column) -> Column:
        return null_to_zero(2 * passed.cast("int") - 1)

    def vote_on_context(
        context: Column, field: str, negative_cues: Sequence[str]
    ) -> Column:
        has_cue = apply_check(field, lambda cues: context.rlike(any_word_pattern(cues)))
        return null_to_zero(has_cue.cast("int")) - context.rlike(
            any_word_pattern(negative_cues)
        ).cast("int")

    value = candidate.value
    gazetteer_vote = when(apply_check("foreign", value.rlike), -1).when(
        apply_check("known", value.rlike), 1
    )
    next_word = regexp_extract(candidate.after, r"^,? ?(\p{L}*)", 1)
    return array(
        to_vote(apply_check("strict", value.rlike)),
        to_vote(apply_check("checksum", lambda validate: validate(value))),
        null_to_zero(gazetteer_vote),
        vote_on_context(candidate.before, "cues_before", gazetteers.NON_PII_CUES),
        vote_on_context(next_word, "cues_after", gazetteers.UNITS),
    )


def extract_features(candidate: Column) -> Column:
    """Return the classifier's categorical features, as indices bounded by ``FEATURE_CARDINALITIES``.

    They supplement the votes with the span's bucketed length, the punctuation before and after it,
    and hashes of the previous word, the next word, the span's first word and its word shape.
    """

    def encode_context(context: Column, patterns: Sequence[str]) -> Column:
        return array_position(array(*map(context.rlike, patterns)), True)

    def hash_to_bucket(value: Column) -> Column:
        return crc32(value.cast("binary")) % HASH_BUCKETS

    def hash_word(text: Column, pattern: str) -> Column:
        return hash_to_bucket(lower(regexp_extract(text, pattern, 1)))

    shape = candidate.value
    for run_pattern, symbol in _WORD_SHAPES.items():
        shape = regexp_replace(shape, run_pattern, symbol)
    return array(
        least(floor(F.length(candidate.value) / _LENGTH_STEP), lit(_LENGTH_LEVELS - 1)),
        encode_context(candidate.before, _LEFT_CONTEXT_PATTERNS),
        encode_context(candidate.after, _RIGHT_CONTEXT_PATTERNS),
        hash_word(candidate.before, _LAST_WORD),
        hash_word(candidate.after, _FIRST_WORD),
        hash_word(candidate.value, _FIRST_WORD),
        hash_to_bucket(shape),
    ).cast("array<int>")


def _matches_to_candidates(found: Column) -> Column:
    """Convert one kind's matches to candidates. Offsets are prefix sums of gap and match lengths."""

    def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        """Return 0 followed by the end offset of each match."""
        lengths = zip_with(
            found.gaps, found.values, lambda a, b: length_fn(concat_ws("", a, b))
        )
        return exclusive_scan(lengths, lambda acc, length: acc + length)

    def build_candidate(offsets: Column, value: Column, i: Column) -> Column:
        end = offsets.points[i + 1]
        byte_end = offsets.bytes[i + 1]
        return struct(
            found.kind.alias("kind"),
            value.alias("value"),
            right(found.gaps[i], lit(_CONTEXT_CHARACTERS)).alias("before"),
            left(found.gaps[i + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            (byte_end - octet_length(value)).alias("byte_start"),
            byte_end.alias("byte_end"),
        )

    end_offsets = struct(
        compute_end_offsets(F.length).alias("points"),
        compute_end_offsets(octet_length).alias("bytes"),
    )
    return bind_once(
        end_offsets,
        lambda offsets: transform(
            found.values, lambda value, i: build_candidate(offsets, value, i)
        ),
    )
