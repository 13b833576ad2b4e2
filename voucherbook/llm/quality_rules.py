"""Rule-based quality filtering using only Spark built-in functions.

Two base rules reject texts that are too short or repetitive. The remaining texts are compared with two
reference distributions for their language. Character class frequencies detect all-caps text, menus,
tables and symbol spam; frequencies of the most common words detect word lists, gibberish and text in
another language. Both comparisons use the Jensen-Shannon distance, from 0 (identical) to 1 (disjoint).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.llm.documents import text_or_empty
from voucherbook.operators.keyed import top_n_per_key
from voucherbook.operators.lookup import lookup
from voucherbook.sources.scratch import materialize

# Character classes: non-uppercase letters, whitespace, uppercase letters, digits and prose punctuation.
# All other characters, including exclamation marks, fall into one additional class.
_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_SPACES = r"\s"
_MINOR_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r""".,;:?'"()\-’“”«»。，、""")
_NUM_CLASSES = len(_MINOR_CLASSES) + 3
_SYMBOLS = "#*$%&|<>"
# Per-text columns used to build language references, in addition to the word count.
_PROFILE_COLUMNS = ("class_counts", "short_words", "variety")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 20
    # Window size in words, and the maximum percentage of words covered by windows that occur more than once.
    repeat_window: int = 8
    max_repeat_percent: int = 30
    # A language's common words are its most frequent short words, which are function words regardless of topic.
    common_words: int = 20
    max_word_chars: int = 4
    max_char_distance: float = 0.18
    # High enough to allow long quotations in another language.
    max_word_distance: float = 0.22
    # The distance rules skip texts with fewer words, because their histograms are too noisy.
    min_words_for_chars: int = 25
    min_words_for_words: int = 50
    # References built from fewer documents are ignored for the same reason.
    min_reference_documents: int = 10

    def __post_init__(self):
        if not 1 <= self.common_words <= 255:
            raise ValueError("common_words must be from 1 to 255")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. The optimiser would inline a named column into every lambda."""
    return F.transform(F.array(value), body)[0]


def _unusual_characters(text: Column) -> Column:
    """Remove a-z and spaces from the text. Little remains of typical prose, which makes counting cheap."""
    return F.regexp_replace(text, f"[ {ascii_lowercase}]+", "")


def _class_counts(text: Column, unusual_chars: Column, spaces: Column) -> Column:
    """Count the characters in each class, given the text's :func:`_unusual_characters` and whitespace count."""

    def count_classes(remaining: Column, classes: Sequence[str]) -> Column:
        if not classes:
            return F.array(F.length(remaining))
        stripped = F.regexp_replace(remaining, f"[{classes[0]}]+", "")
        return _let(
            stripped,
            lambda rest: F.concat(
                F.array(F.length(remaining) - F.length(rest)),
                count_classes(rest, classes[1:]),
            ),
        )

    def build_counts(minor_chars: Column) -> Column:
        return F.concat(
            F.array(F.length(text) - spaces - F.length(minor_chars), spaces),
            count_classes(minor_chars, _MINOR_CLASSES),
        )

    return _let(
        F.regexp_replace(unusual_chars, f"[{_SPACES}{_LETTERS}]+", ""), build_counts
    )


def _bind_text_parts(
    text: Column, body: Callable[[Column, Column, Column], Column]
) -> Column:
    """Call ``body`` with the text's words, unusual characters and class counts, each evaluated once."""

    def bind_parts(tokens: Column, unusual_chars: Column) -> Column:
        non_empty_tokens = F.array_remove(tokens, "")
        class_counts = _class_counts(text, unusual_chars, spaces=F.size(tokens) - 1)
        return _let(
            non_empty_tokens,
            lambda words: _let(
                class_counts, lambda counts: body(words, unusual_chars, counts)
            ),
        )

    return _let(
        F.split(text, _SPACES),
        lambda tokens: _let(_unusual_characters(text), partial(bind_parts, tokens)),
    )


def _total(values: Column, zero: float = 0) -> Column:
    return F.aggregate(values, F.lit(zero), lambda acc, x: acc + x)


def _zip_with_lead(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the one ``offset`` positions later, or with null if that is out of bounds."""
    return _let(
        values,
        lambda array: F.zip_with(
            array, F.slice(array, offset + 1, F.size(array)), combine
        ),
    )


def _find_duplicate_starts(
    values: Column,
    is_equal: Callable[[Column, Column], Column],
    get_start: Callable[[Column], Column],
) -> Column:
    """Sort ``values`` and return the distinct start positions of elements that equal an adjacent element."""

    def get_pair_starts(first: Column, second: Column) -> Column:
        return F.when(
            is_equal(first, second), F.array(get_start(first), get_start(second))
        ).otherwise(F.array())

    return F.array_distinct(
        F.flatten(_zip_with_lead(F.sort_array(values), 1, get_pair_starts))
    )


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by windows that occur more than once, in O(n log n) of the text length.

    Hashing four words per window filters out most windows, and many texts entirely. The remaining windows
    are compared in full. They are built word by word, because slice() copies the whole array.
    """

    def build_window(start: Column) -> Column:
        text = F.concat_ws(
            " ", *[F.get(words, start + offset) for offset in range(window)]
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        return _total(
            _zip_with_lead(
                F.sort_array(starts),
                1,
                lambda start, next_start: F.least(next_start - start, F.lit(window)),
            )
        )

    def count_repeats(hashes: Column) -> Column:
        # Pack the hash (high bits) and position (low bits) into one integer, which sorts much faster than a struct.
        positions = F.sequence(F.lit(0), F.size(hashes).cast("bigint") - 1)
        candidates = _find_duplicate_starts(
            F.zip_with(
                hashes,
                positions,
                lambda value, start: F.shiftleft(value, 32).bitwiseOR(start),
            ),
            lambda first, second: F.shiftright(first.bitwiseXOR(second), 32) == 0,
            lambda packed: packed.bitwiseAND(0xFFFFFFFF).cast("int"),
        )
        starts = _find_duplicate_starts(
            F.transform(candidates, build_window),
            lambda a, b: a.text == b.text,
            lambda entry: entry.start,
        )
        # Trailing words do not start a full window; their null hashes count as one extra distinct value.
        all_distinct = F.size(F.array_distinct(hashes)) > F.size(hashes) - window + 1
        return F.when(all_distinct, 0).otherwise(count_covered_words(starts))

    pair_offset = (window - 1) // 3
    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    pair_hashes = _zip_with_lead(
        word_hashes,
        pair_offset,
        lambda first, second: first.bitwiseXOR(F.shiftright(second, 1)),
    )
    window_hashes = _zip_with_lead(
        pair_hashes,
        window - 1 - pair_offset,
        lambda first, second: first.bitwiseXOR(F.shiftright(second, 2)),
    )
    return F.when(F.size(words) > window, _let(window_hashes, count_repeats)).otherwise(
        0
    )


def _compute_metrics(
    docs: DataFrame, rules: QualityThresholds, carried: Column, with_base: bool = True
) -> DataFrame:
    """Return each row's ``carried`` value, ``lang``, word count, ``_PROFILE_COLUMNS`` and optional base metrics."""
    text = F.col("text")

    def build_metrics(
        words: Column, unusual_chars: Column, class_counts: Column
    ) -> Column:
        non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        base_metrics = {
            "word_chars": _total(class_counts) - class_counts[1],
            "n_symbols": F.length(
                F.regexp_replace(unusual_chars, f"[^{_SYMBOLS}]+", "")
            ),
            "n_dup_lines": _let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }

        def with_profile(short_words: Column) -> Column:
            return F.struct(
                class_counts.alias("class_counts"),
                F.concat_ws(" ", short_words, F.lit("")).alias("short_words"),
                F.size(F.array_distinct(short_words)).alias("variety"),
                F.size(words).cast("bigint").alias("n_words"),
                *[
                    metric.cast("bigint").alias(name)
                    for name, metric in base_metrics.items()
                    if with_base
                ],
            )

        return _let(
            F.filter(words, lambda word: F.length(word) <= rules.max_word_chars),
            with_profile,
        )

    texts = docs.select(
        carried.alias("carried"),
        F.col("lang").cast("string"),
        text_or_empty().alias("text"),
    )
    # Use a generator (inline) so that a downstream filter on the result does not recompute the metrics.
    return texts.select(
        "carried", "lang", F.inline(F.array(_bind_text_parts(text, build_metrics)))
    )


def _common_word_counts() -> Column:
    """Count each of the reference's common words in a text, then append the count of all other words."""

    def count_codes(codes: Column) -> Column:
        return F.transform(
            "common_words",
            lambda _, i: F.length(codes) - F.length(F.replace(codes, F.char(i + 1))),
        )

    def encode_words(word_list: Column) -> Column:
        return F.concat_ws(
            "",
            F.transform(
                F.split("short_words", " "),
                lambda word: F.char(F.find_in_set(word, word_list)),
            ),
        )

    # Encode each word's list position as a single character, so each word is looked up only once.
    common_counts = _let(
        _let(F.array_join("common_words", ","), encode_words), count_codes
    )
    return _let(
        common_counts,
        lambda counts: F.concat(counts, F.array(F.col("n_words") - _total(counts))),
    )


def _jensen_shannon_distance(
    counts: Column, total: Column, reference: Column
) -> Column:
    """Return the base-2 Jensen-Shannon distance between ``counts / total`` and the ``reference`` distribution."""

    def divergence_term(count: Column, expected: Column) -> Column:
        observed = count / total
        kl_terms = [
            F.when(p > 0, p * F.log2(2 * p / (observed + expected))).otherwise(0.0)
            for p in (observed, expected)
        ]
        return (kl_terms[0] + kl_terms[1]) / 2

    return F.when(
        total > 0,
        F.sqrt(F.abs(_total(F.zip_with(counts, reference, divergence_term), 0.0))),
    )


def _exceeds_distance_limit(
    distance_col: str, limit: float, min_words: int, num_bins: Column
) -> Column:
    """Check whether a distance exceeds ``limit``, allowing for twice the divergence expected from sampling noise.

    Characters within a word are not independent, so both histograms use the word count as their sample size.
    """
    noise = F.try_divide(num_bins - 1, 4 * math.log(2) * F.col("n_words"))
    return F.coalesce(
        (F.col("n_words") >= min_words) & (F.col(distance_col) ** 2 > limit**2 + noise),
        F.lit(False),
    )


def _build_class_references(profiles: DataFrame) -> DataFrame:
    """Compute the ``documents`` count and the median share of each character class per language."""
    counts = F.col("class_counts")
    # Rounding shares to thousandths keeps cardinality low, so the exact median needs little memory.
    medians = [
        F.median(F.round(1000.0 * counts[i] / _total(counts))) + 1
        for i in range(_NUM_CLASSES)
    ]
    shares = F.transform(
        "medians", lambda median: median / _total(F.col("medians"), 0.0)
    )
    language_stats = profiles.groupBy("lang").agg(
        F.count("*").alias("documents"), F.array(*medians).alias("medians")
    )
    return language_stats.select("lang", "documents", shares.alias("class_shares"))


def _build_word_references(profiles: DataFrame, common_words: int) -> DataFrame:
    """Compute each language's most common short words and their shares, followed by the share of all other words."""
    # Each list ends with an empty-string sentinel weighted by the text's word count, which gives the language total.
    occurrences = profiles.withColumn("word", F.explode(F.split("short_words", " ")))
    weight = F.expr("1000 * variety div n_words + 1") * F.when(
        F.col("word") == "", F.col("n_words")
    ).otherwise(1)
    totals = occurrences.groupBy("lang", "word").agg(F.sum(weight).alias("weight"))
    # Null out the weight of non-alphabetic words instead of filtering, so the regex runs once per distinct word.
    totals = totals.withColumn(
        "weight", F.when(F.col("word").rlike(r"^[\p{L}\p{M}]*\z"), F.col("weight"))
    )
    top_words = top_n_per_key(
        totals, ["lang"], [F.desc("weight"), "word"], common_words + 1, "place"
    ).filter("weight > 0")
    ranked = top_words.groupBy("lang").agg(
        F.sort_array(
            F.collect_list(
                F.when(F.col("word") != "", F.struct("place", "word", "weight"))
            )
        ).alias("top"),
        F.max("weight").alias("total"),
        (2 * F.max("weight") - F.sum("weight")).alias("others"),
    )
    shares = F.transform(
        F.array_append("top.weight", F.col("others")),
        lambda weight: weight / F.col("total"),
    )
    return ranked.select(
        "lang", F.col("top.word").alias("common_words"), shares.alias("word_shares")
    )


def _build_references(metrics: DataFrame, rules: QualityThresholds) -> DataFrame:
    profiles = (
        metrics.filter("lang IS NOT NULL AND n_words > 0")
        .select("lang", "n_words", *_PROFILE_COLUMNS)
        .distinct()
    )
    return materialize(
        _build_class_references(profiles).join(
            _build_word_references(profiles, rules.common_words), "lang"
        )
    )


def _apply_rules(
    metrics: DataFrame,
    references: DataFrame,
    rules: QualityThresholds,
    source: DataFrame,
) -> DataFrame:
    """Add the distances and rule results. ``source`` provides the rows' languages without computing ``metrics``."""
    class_counts = F.col("class_counts")
    n_words = F.col("n_words")
    distances = F.struct(
        _jensen_shannon_distance(
            class_counts, _total(class_counts), F.col("class_shares")
        ).alias("char_distance"),
        _jensen_shannon_distance(
            _common_word_counts(), n_words, F.col("word_shares")
        ).alias("word_distance"),
    )
    valid_references = references.filter(
        F.col("documents") >= rules.min_reference_documents
    )
    joined = lookup(
        metrics,
        valid_references,
        ["lang"],
        ["class_counts"],
        source=source.select(F.col("lang").cast("string")),
    )

    too_short = n_words < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    is_char_outlier = _exceeds_distance_limit(
        "char_distance",
        rules.max_char_distance,
        rules.min_words_for_chars,
        F.lit(_NUM_CLASSES),
    )
    is_word_outlier = _exceeds_distance_limit(
        "word_distance",
        rules.max_word_distance,
        rules.min_words_for_words,
        F.size("word_shares"),
    )
    reason = (
        F.when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(is_char_outlier, "unusual_characters")
        .when(is_word_outlier, "unusual_words")
    )
    result_columns = {
        "base_failed": too_short | repetitive,
        "kept": reason.isNull(),
        "reason": reason,
    }
    metric_columns = metrics.drop("lang", *_PROFILE_COLUMNS).columns
    with_distances = joined.select(
        *metric_columns, "word_shares", F.inline(F.array(distances))
    )
    return with_distances.withColumns(result_columns).drop("word_shares")


def build_language_references(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute ``documents``, ``class_shares``, ``common_words`` and their ``word_shares`` for each ``lang``.

    ``docs`` may be a trusted corpus or the unfiltered corpus itself, including low-quality texts: duplicates
    count once, class shares are medians over texts, and each text's words are weighted by the diversity of
    its short words. Rows with no language or no words are ignored.
    """
    return _build_references(
        _compute_metrics(docs, rules, F.lit(0), with_base=False), rules
    )


def evaluate_documents(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityThresholds = QualityThresholds(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns, quality metrics and rule results. Each text is read once.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``char_distance`` and ``word_distance``. ``base_failed`` is true if a base rule fails, ``reason`` names
    the first failing rule, and ``kept`` is true if all rules pass. ``references`` defaults to the result of
    :func:`build_language_references` on ``docs``.

    Null or empty texts fail as too short, and long texts are not truncated. If ``lang`` is null or has no
    reference, the distances are null and only the base rules apply. Rows are evaluated independently,
    regardless of id and other columns. Empty input produces empty output.
    """
    metrics = _compute_metrics(docs, rules, F.struct(*carry))
    if references is None:
        metrics = materialize(metrics)
        references = _build_references(metrics, rules)
    evaluated = _apply_rules(metrics, references, rules, source=docs)
    return evaluated.select("carried.*", *evaluated.columns[1:])


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows kept by :func:`evaluate_documents`, with all columns.

    Texts are read twice rather than materialized, and are not shuffled as long as the references are small.
    """
    references = (
        build_language_references(docs, rules) if references is None else references
    )
    evaluated = _apply_rules(
        _compute_metrics(docs, rules, F.struct("*")), references, rules, source=docs
    )
    return evaluated.filter("kept").select("carried.*")
