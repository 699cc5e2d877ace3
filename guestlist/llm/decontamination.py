"""Detect and remove benchmark contamination in training documents using only native Spark expressions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A *window* is an n-gram of
``window_words`` words from a benchmark item; a shorter item yields one window, and an item with no words yields none.
Documents are probed against a broadcast Bloom filter of the window hashes, and every match is verified word by word.
The filter stays within the broadcast threshold for any benchmark size, so only matches are shuffled.

``benchmark`` has the columns ``item_id`` and ``text``. Items with a null id still match but are not listed.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize
from guestlist.llm.frames import (
    nest_columns,
    broadcast_if_small,
    get_broadcast_threshold,
    column,
    unnest_columns,
)

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Size of a broadcast row with two numeric columns.
_PAIR_BYTES = 32
_BITS_PER_WINDOW = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated``.

    A word is a hit if any matching window covers it. ``spans`` lists the runs of consecutive hits by their zero-based
    ``first`` and ``last`` word positions, and ``item_ids`` lists the matching benchmark items as sorted strings. A
    document is contaminated if it has at least one hit and at least ``min_percent`` percent of its words are hits.

    Null or empty texts have no words and are clean. Rows are deduplicated by id and text, with a null id treated
    like any other value. Other columns are ignored. If the benchmark is empty, every document is clean.
    """
    report = _build_contamination_report(
        docs, benchmark, window_words, min_percent, id_col, text_col
    )
    return report.select(
        F.col("key.id").alias(id_col),
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
        "contaminated",
    )


def drop_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving all other rows unchanged, including duplicates."""
    report = _build_contamination_report(
        docs, benchmark, window_words, min_percent, id_col, text_col
    )
    contaminated_keys = broadcast_if_small(
        materialize(report.where("contaminated").select("key")), _estimate_key_bytes()
    )
    return unnest_columns(
        nest_columns(docs, key=_key(id_col, text_col)).join(
            contaminated_keys, "key", "left_anti"
        )
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return all rows of ``docs`` with each matched word and its trailing separators removed from the text.

    The remaining text is preserved verbatim, nulls stay null, and other columns are unchanged.
    """
    report = _build_contamination_report(
        docs, benchmark, window_words, 0, id_col, text_col
    )
    spans = materialize(report.where("contaminated").select("key", "spans"))
    keyed_docs = nest_columns(docs, key=_key(id_col, text_col))
    keyed_docs = keyed_docs.join(
        broadcast_if_small(spans, _estimate_key_bytes() + 32 * F.size("spans")),
        "key",
        "left",
    )
    text = F.col("row")[text_col]
    has_spans = F.col("spans").isNotNull()
    word_pattern = F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*")
    keyed_docs = keyed_docs.withColumn(
        "pieces", F.when(has_spans, F.regexp_extract_all(text, word_pattern, 0))
    )
    starts = F.array_prepend(F.transform("spans.last", lambda last: last + 1), 0)
    stops = F.array_append("spans.first", F.size("pieces"))
    clean_words = F.flatten(
        F.zip_with(
            starts,
            stops,
            lambda start, stop: F.slice("pieces", start + 1, stop - start),
        )
    )
    clean_text = F.concat(
        F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0), F.array_join(clean_words, "")
    )
    return unnest_columns(
        keyed_docs, **{text_col: F.when(has_spans, clean_text).otherwise(text)}
    )


def _key(id_col: str, text_col: str) -> Column:
    """Build an (id, text hash) key that distinguishes documents sharing an id and avoids skew from duplicate texts."""
    return F.struct(
        column(id_col).alias("id"), F.xxhash64(column(text_col)).alias("fingerprint")
    )


def _estimate_key_bytes() -> Column:
    return 64 + F.coalesce(F.octet_length(F.col("key.id").cast("string")), F.lit(0))


def _words(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    # `lower` is much faster than `translate` but also lowercases non-ASCII letters, so use it only on ASCII text.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with its ``hash`` and the ids of the ``items`` that contain it."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _words(F.col("text")).alias("words")
    )
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    starts = items.where(F.size("words") > 0).withColumn(
        "start", F.explode(F.sequence(F.lit(1), last_start))
    )
    window = F.slice("words", F.col("start"), window_words).alias("window")
    return (
        starts.groupBy(window)
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("hash", F.xxhash64("window"))
    )


def _bloom_cell_and_mask(n_cells: int) -> tuple[Column, Column]:
    """Return the Bloom filter cell index and 64-bit mask for ``hash``. The mask comes from the hash's high bits."""
    shifts = (
        F.shiftrightunsigned("hash", 58 - 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_WINDOW)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    return F.pmod("hash", F.lit(n_cells)), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


def _find_candidates(
    tokenized_docs: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Return each ``candidate`` n-gram whose ``hash`` passes the Bloom filter, and at least one row per document.

    Documents are not shuffled. Both broadcast tables are keyed by a hash modulo a fixed size, which keeps them
    within the broadcast threshold for any benchmark.
    """
    n_cells = max(
        1, get_broadcast_threshold(tokenized_docs.sparkSession) // _PAIR_BYTES
    )
    cell, mask = _bloom_cell_and_mask(n_cells)
    bloom_filter = windows.groupBy(cell.alias("cell")).agg(F.bit_or(mask).alias("bits"))

    def hash_first_word(word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(max(1, n_cells // window_words))).alias(
            "opening"
        )

    # Look up which n-gram lengths to hash by first word, so that short items add almost no overhead.
    length_lookup = windows.select(
        hash_first_word(F.col("window")[0]), F.size("window").alias("length")
    ).distinct()
    positions = tokenized_docs.select(
        "key", "words", F.posexplode_outer("words").alias("position", "word")
    ).select(
        "key",
        "position",
        F.size("words").alias("n_words"),
        hash_first_word(F.col("word")),
        F.slice("words", F.col("position") + 1, window_words).alias("ahead"),
    )
    candidate = F.slice("ahead", 1, F.col("length"))
    probed = (
        positions.join(F.broadcast(length_lookup), "opening", "left")
        .withColumn("hash", F.xxhash64(candidate))
        .join(F.broadcast(bloom_filter), cell == F.col("cell"), "left")
    )
    is_match = F.col("length").isNotNull() & (F.col("bits").bitwiseAND(mask) == mask)
    # Hash placeholder rows by their document key so that they do not form a hot join key.
    return probed.where(is_match | (F.coalesce("position", F.lit(0)) == 0)).select(
        "key",
        "n_words",
        "position",
        F.when(is_match, F.col("hash")).otherwise(F.xxhash64("key")).alias("hash"),
        F.when(is_match, candidate).alias("candidate"),
    )


def _find_verified_matches(
    tokenized_docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return a ``verified`` row with the ``position`` of each exact window match, and at least one row per document."""
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    strings = F.concat("window", "items")
    window_bytes = 64 + 16 * F.size(strings) + F.octet_length(F.array_join(strings, ""))
    matched = _find_candidates(tokenized_docs, windows, window_words).join(
        broadcast_if_small(windows, window_bytes), "hash", "left"
    )
    verified = (F.col("candidate") == F.col("window")).alias("verified")
    return matched.select(
        "key",
        "n_words",
        "position",
        F.size("window").alias("length"),
        "items",
        verified,
    )


def _build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_percent: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    tokenized_docs = docs.select(
        _key(id_col, text_col).alias("key"), _words(column(text_col)).alias("words")
    )
    doc_matches = (
        _find_verified_matches(tokenized_docs, benchmark, window_words)
        .groupBy("key", "n_words")
        .agg(
            F.collect_set(
                F.when(F.col("verified"), F.struct("position", "length"))
            ).alias("places"),
            F.collect_set(F.when(F.col("verified"), F.col("items"))).alias("items"),
        )
    )
    hit_ranges = F.transform(
        "places", lambda m: F.sequence(m["position"], m["position"] + m["length"] - 1)
    )
    hits = doc_matches.select(
        "key",
        "n_words",
        _sorted_array_union(hit_ranges).alias("hit"),
        _sorted_array_union(F.col("items")).alias("item_ids"),
    )
    span_starts = F.filter(
        "hit", lambda pos, i: ~F.get("hit", i - 1).eqNullSafe(pos - 1)
    )
    span_ends = F.filter("hit", lambda pos, i: ~F.get("hit", i + 1).eqNullSafe(pos + 1))
    n_words = F.col("n_words").cast("long")
    n_hit = F.size("hit").cast("long")
    return hits.select(
        "key",
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.zip_with(
            span_starts,
            span_ends,
            lambda a, b: F.struct(a.alias("first"), b.alias("last")),
        ).alias("spans"),
        "item_ids",
        ((n_hit > 0) & (100 * n_hit >= min_percent * n_words)).alias("contaminated"),
    )


def _sorted_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))
