"""Format-preserving pseudonymization of PII in text. Runs entirely in the JVM, without a shuffle."""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    isnull,
    length,
    lit,
    overlay,
    raise_error,
    regexp_extract_all,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
)

from inventmap.functions.arrays import let
from inventmap.llm import feistel
from inventmap.llm.personal_formats import EMAIL_PATTERN, WORD_START, PiiFormat, formats

# Over half of each format's domain is valid, so the probability of needing more steps is below 2 ** -128.
_MAX_CYCLE_WALK_STEPS = 128

# Maximum number of candidates that can start within a numeric value of any format, including the value itself.
_MAX_SPAN = 9


def pseudonymize(text: Column, secret: str, restore: bool = False) -> Column:
    """Replace PII with pseudonyms, returning a struct of the new ``text`` and the replaced ``kinds`` in order.

    Card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses, dates and email local parts
    each map to a valid value of the same format and length. For a given ``secret`` the mapping is a permutation:
    equal values get equal pseudonyms across documents regardless of punctuation, and distinct values never
    collide. Set ``restore`` with the same secret to reverse it. Invalid candidates, such as a number with a bad
    check digit or February 30, are left unchanged and do not prevent overlapping values from matching. The
    full text is scanned regardless of length, and null text stays null.

    When valid values overlap, the first one wins. Each four-digit group directly before a card number therefore
    has a 10% chance of being matched as its start, in which case the text may not be restorable.

    As with any permutation, a value maps to itself with probability 1/N, where N is its format's domain size.
    A key derived from the secret appears in query plans, so treat event logs as being as sensitive as the secret.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret")
    key = hashlib.sha256(secret.encode()).hexdigest()
    pii_formats = formats()
    # Use a lookahead so that candidates can overlap. Only email addresses are consumed by the match.
    candidate_pattern = f"{WORD_START}(?=({'|'.join(fmt.pattern for fmt in pii_formats)}))(?:{EMAIL_PATTERN})?"

    def replace_candidates(candidates: Column) -> Column:
        has_no_pii = forall(candidates["kind"], isnull)
        unchanged = struct(
            text.alias("text"), array().cast("array<string>").alias("kinds")
        )
        # Prepend a space so that a candidate at the start of the text still produces a split.
        split_text = split(concat(lit(" "), text), candidate_pattern)
        return when(has_no_pii, unchanged).otherwise(
            let(split_text, lambda parts: _apply_replacements(parts, candidates))
        )

    matches = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(candidate_pattern), 1)
    )
    matches = coalesce(matches, array().cast("array<string>"))
    return let(
        transform(
            matches,
            lambda value: _pseudonymize_candidate(value, pii_formats, key, restore),
        ),
        replace_candidates,
    )


def pseudonymize_documents(documents: DataFrame, secret: str, **options) -> DataFrame:
    """Apply :func:`pseudonymize` to the ``text`` column, preserving text lengths and all other columns.

    Duplicate rows are kept and remain identical, and empty input produces no rows.
    """
    return documents.withColumn(
        "text", pseudonymize(col("text").cast("string"), secret, **options)["text"]
    )


def _apply_replacements(parts: Column, candidates: Column) -> Column:
    """Reassemble text that was split into ``parts`` at each candidate start, substituting the valid ``candidates``.

    A segment runs from one candidate's start to the next. A valid candidate spans every segment it overlaps,
    and later candidates in that span are skipped. To resolve overlaps in one pass, each span length is encoded
    as a digit, and a regex consumes runs whose first digit gives their length.
    """

    def build_segment(candidate: Column, index: Column) -> Column:
        return concat_ws(
            "",
            when(candidate["value"].contains("@"), candidate["value"]),
            parts[index + 1],
        )

    def replace_segments(segments: Column) -> Column:
        def concat_segments(start: Column, count: Column) -> Column:
            return concat_ws(
                "",
                transform(
                    sequence(start, start + count - 1), lambda i: get(segments, i)
                ),
            )

        def encode_span(candidate: Column, index: Column) -> Column:
            counts = sequence(lit(1), lit(_MAX_SPAN))
            covering_counts = F.filter(
                counts,
                lambda count: length(concat_segments(index, count))
                >= length(candidate["value"]),
            )
            return (
                when(candidate["kind"].isNull(), 1)
                .otherwise(covering_counts[0])
                .cast("string")
            )

        def rewrite_span(count: Column, index: Column) -> Column:
            candidate = candidates[index]
            original = concat_segments(index, count)
            rewritten = when(candidate["kind"].isNull(), original).otherwise(
                overlay(original, candidate["value"], 1)
            )
            return when(
                count > 0,
                struct(rewritten.alias("text"), candidate["kind"].alias("kind")),
            )

        def build_result(spans: Column) -> Column:
            text = concat(substr(parts[0], lit(2)), array_join(spans["text"], ""))
            return struct(
                text.alias("text"), array_compact(spans["kind"]).alias("kinds")
            )

        run_pattern = "|".join(
            f"{count}.{{{count - 1}}}" for count in range(1, _MAX_SPAN + 1)
        )
        runs = regexp_extract_all(
            array_join(transform(candidates, encode_span), ""), lit(run_pattern), 0
        )
        span_lengths = transform(
            transform(runs, length),
            lambda n: array_prepend(array_repeat(lit(0), n - 1), n),
        )
        return let(transform(flatten(span_lengths), rewrite_span), build_result)

    return let(transform(candidates, build_segment), replace_segments)


def _pseudonymize_candidate(
    value: Column, pii_formats: list[PiiFormat], key: str, inverse: bool
) -> Column:
    """Return a candidate's ``kind`` and new ``value``. Invalid candidates get a null kind and keep their value."""

    def apply_format(format_index: Column) -> Column:
        def dispatch(func: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *(
                    when(format_index == index, func(fmt))
                    for index, fmt in enumerate(pii_formats)
                )
            )

        kind = get(lit([fmt.kind for fmt in pii_formats]), format_index)

        def permute_once(current: Column) -> Column:
            digits = dispatch(lambda fmt: fmt.digits(current))
            permuted = let(
                dispatch(lambda fmt: fmt.radices(current)),
                lambda radices: feistel.permute(
                    digits, radices, concat(lit(key), kind), inverse
                ),
            )
            rewritten = let(
                permuted,
                lambda new_digits: dispatch(
                    lambda fmt: fmt.rewrite(current, new_digits)
                ),
            )
            return let(
                rewritten,
                lambda new_value: _cycle_walk_state(
                    new_value, dispatch(lambda fmt: fmt.is_valid(new_value))
                ),
            )

        # Cycle walking (Black and Rogaway, 2002): repeating until the result is valid gives a permutation of valid values.
        pseudonym = aggregate(
            sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS)),
            _cycle_walk_state(value, format_index.isNull()),
            lambda state, _: when(state["arrived"], state).otherwise(
                permute_once(state["value"])
            ),
            lambda state: when(state["arrived"], state["value"]).otherwise(
                raise_error("No valid pseudonym found")
            ),
        )
        return struct(kind.alias("kind"), pseudonym.alias("value"))

    format_matches = (
        when(value.rlike(rf"\A(?:{fmt.pattern})\z"), when(fmt.is_valid(value), index))
        for index, fmt in enumerate(pii_formats)
    )
    return let(coalesce(*format_matches), apply_format)


def _cycle_walk_state(value: Column, is_done: Column) -> Column:
    return struct(value.alias("value"), is_done.alias("arrived"))
