"""Loading raw export lines into the fact table.

The load is one Spark job: parse every field by the loader's rules, quarantine lines
whose date the table would refuse, collapse repeats within the batch, skip tuples the
target already holds (a null-safe anti join on the ten data columns) and append the
rest with a load stamp.  Re-running it, or restarting it after a stop, appends
nothing further, because the anti join sees what an earlier run wrote.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import parsing
from adlens.functions.text import strip_ws
from adlens.operators.joins import broadcast_if_small
from adlens.operators.monthly import MONTH, append_by_month, in_months, months_in
from adlens.schema import COUNT_MEASURES, DATA_COLUMNS, DIMENSIONS, FACT_COLUMNS, RAW_FIELDS

INVALID_DATE = "invalid_date"


def spread(lines: DataFrame) -> DataFrame:
    """Spreads an under-partitioned input over the cluster before per-row parsing.

    Parsing is CPU work per line with no shuffle of its own; when the scan yields
    fewer partitions than the session's parallelism (a few large files or row groups),
    a round-robin repartition lets every core parse.  Inputs that already have enough
    partitions, as any large table does, are left as they are.  A stream is always
    spread: its batches are a few files each, and their number of partitions is not known
    in advance.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.isStreaming or lines.rdd.getNumPartitions() < parallelism:
        return lines.repartition(parallelism)
    return lines


def normalize_raw(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed values of every raw line, with ``valid`` false when the date field holds
    something that is not a real yyyy-M-d date.  ``keep`` names extra columns to carry."""
    return spread(lines).select(
        "file_name",
        "line_no",
        *keep,
        parsing.parse_load_date(F.col("date")).alias("date"),
        *[parsing.normalize_dimension(F.col(c)).alias(c) for c in DIMENSIONS],
        parsing.parse_amount(F.col("spend")).alias("spend"),
        *[parsing.parse_count(F.col(c)).alias(c) for c in COUNT_MEASURES],
        parsing.date_is_valid(F.col("date")).alias("valid"),
    )


def rejected_rows(lines: DataFrame) -> DataFrame:
    """Lines the loader refuses, with the raw date and the reason."""
    return lines.where(~parsing.date_is_valid(F.col("date"))).select(
        "file_name", "line_no", F.col("date").alias("raw_date"), F.lit(INVALID_DATE).alias("reason")
    )


def row_fingerprint(lines: DataFrame) -> DataFrame:
    """The 32-bit text insert id of each normalised line.

    The key joins the ten normalised values with '|' (the date as trimmed raw text,
    numbers in shortest plain form, nulls as ''); the id is its 31-multiplier string
    hash.  Equal lines share an id; different lines may collide, so the id is only a
    repeat marker and never decides deduplication.
    """
    raw = lines.withColumn("_raw_date", strip_ws(F.col("date")))
    norm = normalize_raw(raw, keep=["_raw_date"])
    parts = [F.coalesce(F.col("_raw_date"), F.lit(""))]
    parts += [F.col(c) for c in DIMENSIONS]
    parts += [F.coalesce(parsing.plain_number_text(F.col("spend")), F.lit(""))]
    parts += [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in COUNT_MEASURES]
    key = F.concat_ws("|", *parts)
    return norm.select("file_name", "line_no", parsing.string_hash31(key).alias("insert_id"))


def batch_tuples(lines: DataFrame) -> DataFrame:
    """Distinct valid tuples of a batch over the ten data columns, each with one of
    the files that carried it.  Repeats merge map-side before the shuffle."""
    norm = normalize_raw(lines).where("valid")
    return norm.groupBy(*DATA_COLUMNS).agg(F.min("file_name").alias("source_file_name"))


def null_safe_key(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """The join condition that all ``cols`` agree, nulls being equal."""
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def missing_from(batch: DataFrame, target: DataFrame, *more: DataFrame, cols: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Rows of ``batch`` whose ``cols`` occur in none of the target tables (nulls equal).

    Only target rows dated on one of the batch's days (null included) can match.  The
    targets are first cut to the batch's months, which lets the scan skip the others even
    if one line is years late, and then to its days by a semi join.  That list of days is
    bounded by the calendar span and is broadcast after a check of its row count, shuffled
    beyond it.  Of the remaining rows only those whose hash occurs in the batch can match;
    a hash join finds them without sorting the target and holds one number per tuple of the
    batch.  They are reduced to distinct tuples and meet the batch, itself distinct, in a
    shuffled anti join on the whole tuple, so the hash alone never decides.
    """
    months = months_in(batch)
    held = functools.reduce(DataFrame.union, [in_months(t, months).select(*cols) for t in (target, *more)])
    days = broadcast_if_small(batch.select("date").distinct())
    held = held.join(days, held["date"].eqNullSafe(days["date"]), "left_semi")
    # Values of different types may be equal and yet differ in their hashes.
    alike = [c for c in cols if held.schema[c].dataType == batch.schema[c].dataType]
    hashes = batch.select(F.xxhash64(*alike).alias("_hash")).hint("shuffle_hash")
    held = held.withColumn("_hash", F.xxhash64(*alike)).join(hashes, "_hash", "left_semi").drop("_hash").distinct()
    return batch.join(held, null_safe_key(batch, held, cols), "left_anti")


def stamp(rows: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Adds the load time and keeps the fact table's column order."""
    load = load_time if load_time is not None else F.current_timestamp()
    return rows.withColumn("load_date", load.cast("timestamp")).select(*FACT_COLUMNS)


def new_rows(lines: DataFrame, target: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Stamped rows of ``lines`` that ``target`` lacks, one per distinct tuple."""
    return stamp(missing_from(batch_tuples(lines), target), load_time)


def append_rows(rows: DataFrame, path: str, target: DataFrame) -> None:
    """Appends to the table at ``path``, read as ``target``, by month if it is stored so."""
    if MONTH in target.columns:
        append_by_month(rows, path)
    else:
        rows.write.mode("append").parquet(path)


def append_missing(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Appends the rows whose ``keys`` (nulls equal) the table at ``path`` lacks, which it
    creates if need be.  ``rows`` must not repeat a key, so a rerun adds nothing."""
    try:
        held = spark.read.parquet(path).select(*keys).distinct()
        rows = rows.join(held, null_safe_key(rows, held, keys), "left_anti")
    except AnalysisException:
        pass
    rows.write.mode("append").parquet(path)


def quarantine(spark: SparkSession, lines: DataFrame, quarantine_path: str) -> None:
    """Appends the refused lines of ``lines`` that the quarantine table does not hold yet.

    Beside the raw date and the reason it keeps the whole ``line`` as JSON.  Lines with the
    same file, number and text are one line, read twice.  Lines without a number can't be
    told apart by place, so equal ones of a file are counted by ``occurrence``.
    """
    place = ["file_name", "line_no", "raw_date", "reason", "line"]
    line = F.to_json(F.struct(*RAW_FIELDS), {"ignoreNullFields": "false"})
    refused = lines.where(~parsing.date_is_valid(F.col("date"))).select(
        "file_name", "line_no", F.col("date").alias("raw_date"), F.lit(INVALID_DATE).alias("reason"), line.alias("line")
    )
    times = F.when(F.col("line_no").isNull(), F.count("*")).otherwise(1).cast("int")
    counted = refused.groupBy(*place).agg(times.alias("n"))
    append_missing(
        spark, counted.select(*place, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("occurrence")), quarantine_path,
        ["file_name", "line_no", "line", "occurrence"],
    )


def append_new(
    spark: SparkSession,
    lines: DataFrame,
    target_path: str,
    staging_root: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Appends the tuples of ``lines`` that the table at ``target_path`` lacks.  The table may
    be partitioned by month, which spares reading the others.

    The batch's distinct tuples are parsed once and written to a fresh staging
    folder under ``staging_root``; the cut of the target to the batch's days and the
    anti join read them from there (the day list reads only the date column).  The
    new rows are staged too, so the anti join never reads a table it is writing, and
    then appended.  Refused lines go to ``quarantine_path`` when given.  Returns the
    appended rows, read back from staging.
    """
    started = F.lit(dt.datetime.now(dt.timezone.utc))
    if quarantine_path:
        quarantine(spark, lines, quarantine_path)
    target = spark.read.parquet(target_path)
    staging = f"{staging_root.rstrip('/')}/staging-{uuid.uuid4().hex}"
    batch_tuples(lines).write.mode("errorifexists").parquet(f"{staging}/tuples")
    tuples = spark.read.parquet(f"{staging}/tuples")
    stamp(missing_from(tuples, target), started).write.mode("errorifexists").parquet(f"{staging}/rows")
    appended = spark.read.parquet(f"{staging}/rows")
    append_rows(appended, target_path, target)
    return appended


# ---------------------------------------------------------------------------
# Profiles of the raw lines
# ---------------------------------------------------------------------------


def _parsed_is_null(c: str) -> Column:
    if c == "date":
        return parsing.parse_load_date(F.col(c)).isNull()
    if c == "spend":
        return parsing.parse_amount(F.col(c)).isNull()
    if c in COUNT_MEASURES:
        return parsing.parse_count(F.col(c)).isNull()
    return F.lit(False)


def raw_csv_profile(lines: DataFrame) -> DataFrame:
    """Per raw column: missing, blank, padded and unparseable values, in one scan."""
    aggs = []
    for c in RAW_FIELDS:
        x = F.col(c)
        blank = x.isNotNull() & (strip_ws(x) == "")
        nonblank = x.isNotNull() & (strip_ws(x) != "")
        aggs += [
            F.count_if(x.isNull()).alias(f"n_null__{c}"),
            F.count_if(blank).alias(f"n_blank__{c}"),
            F.count_if(nonblank & (strip_ws(x) != x)).alias(f"n_padded__{c}"),
            F.count_if(nonblank & _parsed_is_null(c)).alias(f"n_unparseable__{c}"),
        ]
    wide = spread(lines).agg(*aggs)
    stats = ["n_null", "n_blank", "n_padded", "n_unparseable"]
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), *[F.col(f"{s}__{c}").alias(s) for s in stats])
                for c in RAW_FIELDS
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def infer_column_types(lines: DataFrame, cols: Sequence[str] = tuple(RAW_FIELDS)) -> DataFrame:
    """The narrowest type that every non-empty value of a text column fits.

    bigint (signed digits within 64 bits), else double (decimal or exponent number),
    else date (a valid yyyy-MM-dd), else string.  One scan counts the values that fit
    each type; a single misfit decides.
    """
    aggs = []
    for c in cols:
        x = F.col(c)
        present = x.isNotNull() & (x != "")
        is_long = x.rlike(parsing.INTEGER_PATTERN) & x.try_cast("bigint").isNotNull()
        is_double = x.rlike(parsing.NUMBER_PATTERN)
        is_date = x.rlike(ISO_DATE_PATTERN) & F.try_to_date(x, "yyyy-MM-dd").isNotNull()
        aggs += [
            F.count_if(present).alias(f"n__{c}"),
            F.count_if(present & is_long).alias(f"long__{c}"),
            F.count_if(present & is_double).alias(f"double__{c}"),
            F.count_if(present & is_date).alias(f"date__{c}"),
        ]
    wide = lines.agg(*aggs)
    rows = []
    for c in cols:
        n = F.col(f"n__{c}")
        kind = (
            F.when(n == 0, F.lit("string"))
            .when(F.col(f"long__{c}") == n, F.lit("bigint"))
            .when(F.col(f"double__{c}") == n, F.lit("double"))
            .when(F.col(f"date__{c}") == n, F.lit("date"))
            .otherwise(F.lit("string"))
        )
        rows.append(F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type"), n.alias("n_nonempty")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
