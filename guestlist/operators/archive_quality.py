"""Data quality checks and repairs for malformed lines in the text archive.

The input is a DataFrame of lines with ``line_seq``, ``file_path`` and ``line`` columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestlist.execution import materialize
from guestlist.functions.values import (
    digest,
    once,
    nan_if_null,
    parse_decimal,
    parse_integer,
)
from guestlist.operators.combine import join_skewed, union_all
from guestlist.operators.timeline import Timeline, max_before, lag, sum_before
from guestlist.schema import FIELDS, FLAT_COLUMNS
from guestlist.sources.text_archive import (
    NULL_MARKERS,
    TABS_PER_LINE,
    folder_batch_ms,
    one_line,
    split_lines,
    tab_count,
)

# The fields between the member ID and the group coordinates have no fixed format, so their boundaries are ambiguous.
_AMBIGUOUS_FIELDS = ("mem_name", "group_id", "group_name", "group_topics")
_FREE_TEXT_FIELDS = ("venue_name", "event_name", _AMBIGUOUS_FIELDS[0])
_CAPTURED_FIELDS = [
    field.name for field in FIELDS if field.name not in _AMBIGUOUS_FIELDS[1:]
]
_FIELD_PATTERNS = {
    field.name: "-?[0-9][0-9.E-]*|NaN" for field in FIELDS if field.type == "double"
} | {"event_time": "[0-9-]{10}T[0-9:.]+Z|null|"}


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign newly read lines a ``line_seq`` ordered by batch, file and position within the file.

    Lines are numbered within the file blocks that Spark reads, so only the blocks need to be sorted.
    """
    lines = materialize(lines.withColumn("position", F.monotonically_increasing_id()))
    blocks = materialize(
        lines.groupBy("file_path", "block")
        .agg(
            F.min("position").alias("first"),
            F.count("*").alias("size"),
            F.lit(0).alias("archive"),
        )
        .withColumn(
            "batch_ms", F.coalesce(folder_batch_ms(F.col("file_path")), F.lit(-1))
        )
        .withColumn(
            "turn",
            F.row_number().over(
                Window.partitionBy("batch_ms").orderBy("file_path", "block")
            ),
        )
    )
    block_offsets = Timeline.of(blocks, "archive", "batch_ms", "turn").scan(
        blocks, start=sum_before(F.col("size"))
    )
    numbered = lines.join(block_offsets, ["file_path", "block"])
    return numbered.selectExpr(
        "start + (position - first) AS line_seq", "file_path", "line"
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's blank, intact, long and short lines, and those that duplicate an earlier line in any file."""
    line, tabs = F.col("line"), F.col("tabs")
    tab_counts = lines.select(
        "file_path", F.when(line != "", tab_count(line)).alias("tabs")
    )
    file_stats = tab_counts.groupBy("file_path").agg(
        F.count("*").alias("line_count"),
        F.count_if(tabs.isNull()).alias("blank_lines"),
        F.count_if(tabs == TABS_PER_LINE).alias("intact_lines"),
        F.count_if(tabs > TABS_PER_LINE).alias("long_lines"),
        F.count_if(tabs < TABS_PER_LINE).alias("short_lines"),
    )
    by_digest = lines.where(line != "").groupBy(digest(line))
    first_occurrences = by_digest.agg(
        F.min_by("file_path", "line_seq").alias("file_path")
    )
    original_counts = first_occurrences.groupBy("file_path").agg(
        F.count("*").alias("originals")
    )
    duplicate_count = (
        F.col("line_count") - F.col("blank_lines") - F.coalesce("originals", F.lit(0))
    )
    return file_stats.join(original_counts, "file_path", "left").select(
        "file_path",
        folder_batch_ms(F.col("file_path")).alias("batch_ms"),
        *file_stats.columns[1:],
        duplicate_count.alias("repeated_lines"),
    )


def reassemble_fragments(lines: DataFrame) -> DataFrame:
    """Concatenate each file's consecutive short lines with spaces, setting ``repaired`` if the result is intact.

    Large files are scanned in slices. Only the lines of a single run, which form one output value, are collected.
    """
    return _merge_fragment_runs(_locate_fragments(lines)).select(
        "first_line_seq", "file_path", "pieces", "repaired", "line"
    )


def _locate_fragments(lines: DataFrame) -> DataFrame:
    """Return each short line as a ``fragment``, with the previous non-fragment line in its file as ``after_line``."""
    line = F.col("line")
    # Non-fragment lines only mark run boundaries, so drop their text before the shuffle.
    marked = lines.where(line != "").select(
        "file_path",
        "line_seq",
        F.when(tab_count(line) < TABS_PER_LINE, line).alias("fragment"),
    )
    boundary = F.when(F.col("fragment").isNull(), F.col("line_seq"))
    with_boundaries = Timeline.of(lines, "file_path", "line_seq").scan(
        marked, after_line=max_before(boundary)
    )
    return with_boundaries.where(F.col("fragment").isNotNull())


def _merge_fragment_runs(fragments: DataFrame) -> DataFrame:
    sorted_fragments = F.sort_array(F.collect_list(F.struct("line_seq", "fragment")))[
        "fragment"
    ]
    runs = fragments.groupBy("file_path", "after_line").agg(
        F.min("line_seq").alias("first_line_seq"),
        F.count("*").alias("pieces"),
        F.array_join(sorted_fragments, " ").alias("line"),
    )
    return runs.withColumn("repaired", tab_count(F.col("line")) == TABS_PER_LINE)


def realigned_lines(lines: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Return lines with extra tabs, ``repaired`` where the tabs belong to free-text fields, listed in ``fields``.

    Coordinates and timestamps have fixed formats, which mark the end of the venue and event names. Tabs from the
    member name through the group topics are resolved against the groups in intact lines and the optional flat
    ``records``. A line without a unique best parse is ``ambiguous``. Trailing tabs are dropped. Lines that cannot
    be repaired are returned unchanged.
    """
    line = F.col("line")
    values = F.col("values")
    pattern = _shifted_line_pattern()
    captures = (
        F.regexp_extract(line, pattern, index).alias(name)
        for index, name in enumerate(_CAPTURED_FIELDS, 1)
    )
    shifted = lines.where(tab_count(line) > TABS_PER_LINE)
    shifted = shifted.withColumn(
        "captured", once(F.when(line.rlike(pattern), F.struct(*captures)))
    )
    shifted = materialize(
        shifted.withColumn(
            "loose", F.split(F.col("captured")[_AMBIGUOUS_FIELDS[0]], "\t")
        )
    )
    is_unambiguous = F.size("loose") == len(_AMBIGUOUS_FIELDS)
    resolved = _resolve_ambiguous_fields(
        shifted.where(~is_unambiguous).select("line_seq", "loose"),
        _get_known_groups(lines, records),
    )
    parsed = shifted.join(resolved, "line_seq", "left")
    best_parse = F.when(is_unambiguous, F.col("loose")).otherwise(F.col("reading"))
    field_values = (
        (
            best_parse[_AMBIGUOUS_FIELDS.index(n)]
            if n in _AMBIGUOUS_FIELDS
            else F.col("captured")[n]
        )
        for n in FLAT_COLUMNS
    )
    fields_with_tabs = (
        F.when(values[position].contains("\t"), name)
        for position, name in enumerate(FLAT_COLUMNS)
    )
    return parsed.withColumn(
        "values", once(F.when(best_parse.isNotNull(), F.array(*field_values)))
    ).select(
        "line_seq",
        "file_path",
        values.isNotNull().alias("repaired"),
        (values.isNull() & F.col("captured").isNotNull()).alias("ambiguous"),
        F.concat_ws(",", *fields_with_tabs).alias("fields"),
        F.coalesce(F.array_join(F.transform(values, one_line), "\t"), line).alias(
            "line"
        ),
    )


def _get_known_groups(lines: DataFrame, records: DataFrame | None) -> DataFrame:
    """Return the distinct group IDs, names and topics as they would be serialized in an archive line."""
    groups = split_lines(lines.where(tab_count(F.col("line")) == TABS_PER_LINE)).select(
        *_AMBIGUOUS_FIELDS[1:]
    )
    groups = groups.unionByName(records.select(*groups.columns)) if records else groups
    variants = groups.distinct().withColumn(
        "null_text", F.explode(F.lit(list(NULL_MARKERS)))
    )
    return variants.select(
        *(
            one_line(F.coalesce(name, "null_text")).alias(name)
            for name in groups.columns
        )
    ).distinct()


def _resolve_ambiguous_fields(shifted: DataFrame, groups: DataFrame) -> DataFrame:
    """Return as ``reading`` the parse of each line's ``loose`` tokens that best matches a known group, if unique.

    A candidate parse needs a known group ID, plus a matching name, matching topics, or only one possible boundary
    between the two.
    """
    tokens = shifted.select(
        "line_seq",
        F.size("loose").alias("size"),
        F.posexplode("loose").alias("at", "group_id"),
    )
    id_matches = join_skewed(
        tokens.where("at BETWEEN 1 AND size - 3"), groups, "group_id"
    ).join(shifted, "line_seq")
    id_matches = id_matches.withColumns(
        {
            "mem_name": F.array_join(F.slice("loose", 1, F.col("at")), "\t"),
            "rest": F.array_join(
                F.slice("loose", F.col("at") + 2, F.col("size")), "\t"
            ),
        }
    )
    rest, boundary = F.col("rest"), F.col("border")
    boundaries = F.array(
        F.when(
            one_line(rest).startswith(F.col("group_name")), F.length("group_name") + 1
        ),
        F.when(
            one_line(rest).endswith(F.col("group_topics")),
            F.length(rest) - F.length("group_topics"),
        ),
        F.when(tab_count(rest) == 1, F.instr(rest, "\t")),
    )
    fields = F.array(
        "mem_name", "group_id", F.left(rest, boundary - 1), F.substr(rest, boundary + 1)
    ).alias("reading")
    candidates = id_matches.select(
        "*", F.posexplode(boundaries).alias("evidence", "border")
    )
    candidates = candidates.where(
        (boundary > 0) & (F.substr(rest, boundary, F.lit(1)) == "\t")
    )
    scored = candidates.groupBy("line_seq", fields).agg(
        F.count_distinct("evidence").alias("support")
    )
    tied_or_better_count = F.count("*").over(
        Window.partitionBy("line_seq").orderBy(F.desc("support"))
    )
    return (
        scored.withColumn("rivals", tied_or_better_count - 1)
        .where("rivals = 0")
        .select("line_seq", "reading")
    )


def restoration_ledger(lines: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Return each line's outcome (``fate``) after the archive is reassembled, realigned and deduplicated.

    A record is assigned to an intact line, a realigned line, or the first line of a reassembled run. The first
    occurrence of each text is 'kept', with the text in ``record``, and duplicates are marked 'copy'. Continuation
    lines of a reassembled run are 'joined'. All of these reference the first occurrence through ``kept_seq``.
    Any other line is 'blank' or 'quarantined'.
    """
    line = F.col("line")
    seq = F.col("line_seq")
    text = F.col("text")
    fragments = materialize(_locate_fragments(lines))
    runs = materialize(_merge_fragment_runs(fragments).where("repaired"))
    intact = lines.where(tab_count(line) == TABS_PER_LINE)
    reassembled = runs.withColumnRenamed("first_line_seq", "line_seq")
    sources = intact, realigned_lines(lines, records).where("repaired"), reassembled
    record_lines = union_all(df.select(seq, line.alias("text")) for df in sources)
    record_lines = materialize(record_lines.withColumn("key", digest(text)))
    is_same_run = (F.col("piece.file_path") == F.col("run.file_path")) & F.expr(
        "piece.after_line <=> run.after_line"
    )
    run_fragments = fragments.alias("piece").join(
        runs.withColumn("key", digest(line)).alias("run"), is_same_run
    )
    continuation_lines = run_fragments.where(seq != F.col("first_line_seq")).select(
        seq, "key"
    )
    first_occurrences = record_lines.groupBy("key").agg(F.min(seq).alias("kept_seq"))
    is_first = seq == F.col("kept_seq")
    outcome = (
        F.when(text.isNull(), "joined")
        .when(is_first, "kept")
        .otherwise("copy")
        .alias("fate")
    )
    outcomes = join_skewed(
        union_all([record_lines, continuation_lines]), first_occurrences, "key"
    ).select(seq, outcome, "kept_seq", F.when(is_first, text).alias("record"))
    default_outcome = (
        F.when(line == "", "blank").otherwise("quarantined").alias("unused")
    )
    ledger = lines.select(seq, "file_path", default_outcome).join(
        outcomes, "line_seq", "left"
    )
    return ledger.select(
        seq,
        "file_path",
        F.coalesce("fate", "unused").alias("fate"),
        "kept_seq",
        "record",
    )


def find_batch_gaps(lines: DataFrame) -> DataFrame:
    """Find gaps between consecutive batch folders where at least one expected batch is missing.

    The batch interval is inferred as the most frequent difference between consecutive batches, the shortest on a tie.
    """
    batches = (
        lines.select("file_path")
        .distinct()
        .select(folder_batch_ms(F.col("file_path")).alias("next_batch_ms"))
    )
    batches = materialize(batches.dropna().distinct().withColumn("archive", F.lit(0)))
    intervals = Timeline.of(batches, "archive", "next_batch_ms").scan(
        batches, batch_ms=lag(F.col("next_batch_ms"))
    )
    intervals = intervals.dropna().withColumn(
        "step_ms", F.col("next_batch_ms") - F.col("batch_ms")
    )
    modal_interval = (
        intervals.groupBy("step_ms")
        .count()
        .orderBy(F.desc("count"), "step_ms")
        .select("step_ms")
        .limit(1)
    )
    gaps = intervals.withColumn("interval_ms", modal_interval.scalar()).selectExpr(
        "batch_ms",
        "next_batch_ms",
        "interval_ms",
        "step_ms div interval_ms - 1 AS missing_batches",
    )
    return gaps.where(F.col("missing_batches") > 0)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the first occurrence of each non-empty line, with counts of its ``copies`` and distinct ``files``."""
    deduplicated = (
        lines.where(F.col("line") != "")
        .groupBy("line")
        .agg(
            F.min("line_seq").alias("line_seq"),
            F.min_by("file_path", "line_seq").alias("file_path"),
            F.count("*").alias("copies"),
            F.count_distinct("file_path").alias("files"),
        )
    )
    return deduplicated.select("line_seq", "file_path", "line", "copies", "files")


def line_rejection_reason(line: Column) -> Column:
    """Return the reason a line cannot be parsed into a typed record, or null if it is valid."""
    guests = F.substring_index(F.substring_index(line, "\t", 4), "\t", -1)
    return (
        F.when(tab_count(line) != TABS_PER_LINE, "field_count")
        .when(F.substring_index(line, "\t", 1).isin(*NULL_MARKERS), "missing_id")
        .when(parse_integer(guests).isNull(), "bad_guests")
    )


def unsound_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed into typed records, with the rejection reason in ``fault``."""
    return lines.withColumn("fault", line_rejection_reason(F.col("line"))).where(
        F.col("fault").isNotNull()
    )


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed flat records. Non-numeric coordinates become NaN."""
    parsers = {
        "string": lambda text: text,
        "int": parse_integer,
        "double": lambda text: nan_if_null(parse_decimal(text)),
    }
    fields = split_lines(lines.where(line_rejection_reason(F.col("line")).isNull()))
    return fields.select(
        *(parsers[field.type](F.col(field.name)).alias(field.name) for field in FIELDS)
    )


def _shifted_line_pattern() -> str:
    """Build a regex with one capture group per field, except that the ambiguous fields share a single group.

    Each free-text field opens an atomic group, so a non-matching line fails in linear time.
    """
    pattern = ""
    for name in _CAPTURED_FIELDS:
        if name == _AMBIGUOUS_FIELDS[0]:
            pattern += rf")(?>((?:[^\t]*+\t){{{len(_AMBIGUOUS_FIELDS) - 1}}}.*?)"
        elif name in _FREE_TEXT_FIELDS:
            pattern += ")(?>(.*?)"
        elif name in _FIELD_PATTERNS:
            pattern += rf"(\\N|{_FIELD_PATTERNS[name]})"
        else:
            pattern += r"([^\t]*+)"
        pattern += r"\t*\z" if name == _CAPTURED_FIELDS[-1] else r"\t"
    return rf"(?s)\A(?>{pattern})"
