"""Heuristic quality rules: a table of thresholds compiled into one ``select`` of built-ins."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from barsmith.llm.frames import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"\A\s*[-*•‣◦]"
REPEAT_WINDOW_WORDS = 3
# Enough bits to hold any array index.
START_BITS = 31

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it of on or that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()

# Maps each ratio to its (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = sorted({count for pair in RATIOS.values() for count in pair})


class Rule(NamedTuple):
    """Inclusive lower and upper bounds for a count or ratio."""

    measure: str
    minimum: float | None = None
    maximum: float | None = None


RULES = (
    Rule("n_words", minimum=50),
    Rule("mean_word_length", minimum=3, maximum=10),
    Rule("symbol_ratio", maximum=0.1),
    Rule("stop_word_ratio", minimum=0.05),
    Rule("repeat_word_ratio", maximum=0.5),
    Rule("dup_line_ratio", maximum=0.4),
    Rule("bullet_line_ratio", maximum=0.9),
    Rule("ellipsis_line_ratio", maximum=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS`` columns, the failing measures as ``failed_rules``, and a ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. ``word_chars`` counts code
    points, ``n_dup_lines`` counts lines equal to an earlier line, and ``n_repeat_words`` counts
    words covered by a trigram that occurs more than once in the text.

    Null text is treated as empty: all its counts and ratios are 0. Thresholds are inclusive.
    Texts are never truncated, and each row is evaluated independently.
    """
    text = coalesce("text", lit(""))
    tokenized = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = let(
        tokenized,
        lambda parts: _compute_text_counts(text, parts.words, parts.lines, stop_words),
    )
    # Use a generator so the struct is evaluated once, even if callers later filter on its fields.
    rule_results = inline(
        transform(array(counts), lambda row_counts: _evaluate_rules(row_counts, rules))
    )
    return docs.drop(*COUNTS, "failed_rules", "kept").select("*", rule_results)


def _evaluate_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    violations = [when(_violates_rule(counts, rule), rule.measure) for rule in rules]
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    return counts.withField("failed_rules", failed_rules).withField(
        "kept", size(failed_rules) == 0
    )


def _violates_rule(counts: Column, rule: Rule) -> Column:
    if rule.measure in RATIOS:
        numerator, denominator = RATIOS[rule.measure]
        value = coalesce(try_divide(counts[numerator], counts[denominator]), lit(0))
    elif rule.measure in COUNTS:
        value = counts[rule.measure]
    else:
        raise ValueError(
            f"Unknown measure {rule.measure}; choose from {[*COUNTS, *RATIOS]}"
        )
    return (value < lit(rule.minimum)) | (value > lit(rule.maximum))


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(*stop_words))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes equal n-grams adjacent, so the cost is O(n log n) rather than quadratic. Only
    n-grams that share a hash are built and compared as strings, so the count is still exact.
    """

    def build_ngram_struct(start: Column) -> Column:
        ngram_text = concat_ws(" ", *_ngram_at(words, start))
        return struct(ngram_text.alias("words"), start.alias("start"))

    def filter_repeated_ngrams(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram.words == get(sorted_ngrams, i - 1).words)
            | (ngram.words == get(sorted_ngrams, i + 1).words),
        )

    ngrams = sort_array(transform(_duplicate_hash_starts(words), build_ngram_struct))
    word_positions = transform(
        let(ngrams, filter_repeated_ngrams),
        lambda ngram: array(*[ngram.start + k for k in range(REPEAT_WINDOW_WORDS)]),
    )
    has_multiple_ngrams = size(words) > REPEAT_WINDOW_WORDS
    return when(
        has_multiple_ngrams, size(array_distinct(flatten(word_positions)))
    ).otherwise(0)


def _duplicate_hash_starts(words: Column) -> Column:
    """Return the start indices of n-grams with a duplicate hash. Requires at least two n-grams.

    Each n-gram is packed into one long, with its hash in the high bits and its start index in the
    low bits, because longs sort much faster than strings.
    """

    def build_sort_key(start: Column) -> Column:
        return shiftleft(xxhash64(*_ngram_at(words, start)), START_BITS).bitwiseOR(
            start
        )

    def find_duplicate_hash_keys(keys: Column) -> Column:
        pair_indices = F.filter(
            sequence(lit(0), last_start - 1),
            lambda i: shiftright(keys[i].bitwiseXOR(keys[i + 1]), START_BITS) == 0,
        )
        return flatten(transform(pair_indices, lambda i: array(keys[i], keys[i + 1])))

    last_start = size(words) - REPEAT_WINDOW_WORDS
    keys = sort_array(transform(sequence(lit(0), last_start), build_sort_key))
    duplicate_hash_keys = array_distinct(let(keys, find_duplicate_hash_keys))
    return transform(
        duplicate_hash_keys, lambda key: key.bitwiseAND(2**START_BITS - 1).cast("int")
    )


def _ngram_at(words: Column, start: Column) -> list[Column]:
    return [words[start], *[words[start + k] for k in range(1, REPEAT_WINDOW_WORDS)]]
