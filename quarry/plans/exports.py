"""End-to-end runs: read raw files, compute a job, write its text, CSV or Avro output.

Counters are gathered with ``DataFrame.observe`` while the output is written, so no second
pass over the data is needed; each run returns its counters as a dict. A run fails if its output exists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import city_bucket
from quarry.operators import events as ev
from quarry.operators import indexes as ix
from quarry.operators import sessions as ss
from quarry.operators import text
from quarry.operators import vehicles as vh
from quarry.schemas import SESSION_TYPES
from quarry.sources import readers, writers

Paths = str | Iterable[str]


def _observed(df: DataFrame, name: str, *metrics) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, *metrics), obs


def _counts(obs: Observation) -> dict:
    return {k: int(v) if v is not None else 0 for k, v in obs.get.items()}


def run_word_count(spark: SparkSession, inputs: Paths, output: str) -> dict:
    """Count raw tokens of text files; write ``word<TAB>count`` lines sorted within each file."""
    lines = readers.read_lines(spark, inputs)
    lines, obs = _observed(lines, "lines", F.count(F.lit(1)).alias("input_lines"))
    writers.write_kv_text(text.word_count(lines), "word", "count", output)
    return _counts(obs)


def run_word_count_sorted(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Write ``(word,count)`` tuple lines in byte order of the word, across ordered files."""
    counts = text.word_count(readers.read_lines(spark, inputs))
    line = F.format_string("(%s,%d)", F.col("word"), F.col("count"))
    counts.select(line.alias("value"), "word").orderBy("word").select("value").write.text(output)


def run_word_line_stats(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Write ``word<TAB>document_count,mean,variance`` lines."""
    stats = text.word_line_stats(readers.read_lines(spark, inputs))
    value = F.concat_ws(",", F.col("document_count").cast("string"), F.col("mean").cast("string"),
                        F.col("variance").cast("string"))
    writers.write_kv_text(stats, "word", value, output)


def run_word_stats_full(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Write ``word<TAB>{json statistics}`` lines."""
    stats = text.word_stats_full(readers.read_lines(spark, inputs))
    writers.write_json_text(stats, ["word"], ["total_count", "sum_of_squares", "document_count", "min", "max",
                                              "mean", "variance"], output)


def run_parse_event_log(spark: SparkSession, inputs: Paths, output: str, quarantine: str | None = None,
                        allow_drop: bool = True) -> dict:
    """Type the TSV click log into Parquet; quarantine malformed lines with their reason.

    With ``allow_drop=False`` a malformed line makes the run fail before anything is written.
    """
    raw = readers.read_event_log(spark, inputs)
    checked = ev.with_rejection_reason(raw)
    checked, obs = _observed(checked, "parse", F.count(F.lit(1)).alias("lines"),
                             F.count("reason").alias("malformed"))
    if not allow_drop:
        if not ev.with_rejection_reason(raw).filter(F.col("reason").isNotNull()).isEmpty():
            raise ValueError("the log has malformed lines; nothing was written")
        typed = ev.parse_event_log(raw, on_error="raise")
        typed.write.parquet(output)
        return {"malformed": 0}
    ev.typed_events(checked.filter(F.col("reason").isNull())).write.parquet(output)
    if quarantine:
        ev.event_log_quarantine(raw).write.parquet(quarantine)
    return _counts(obs)


def run_field_value_profile(spark: SparkSession, inputs: Paths, output: str) -> dict:
    """Write ``field:value<TAB>count`` lines; report lines read."""
    raw = readers.read_event_log(spark, inputs)
    raw, obs = _observed(raw, "profile", F.count(F.lit(1)).alias("lines_read"))
    profile = ev.field_value_profile(raw)
    writers.write_kv_text(profile, F.concat_ws(":", "field", "value"), "count", output)
    return _counts(obs)


def run_city_sessions(spark: SparkSession, inputs: Paths, output: str, seed: int = ss.DEFAULT_SEED,
                      rate: float = ss.PASSIVE_KEEP_RATE, n_buckets: int = 6, files: int | None = None) -> dict:
    """Build city sessions from one or more logs, keep a share of passive showers and write
    ``n_buckets`` city-hashed outputs sorted by user and city (``files`` spreads the writing
    over that many range-partitioned tasks). Returns the run's counters."""
    short = ev.short_events(readers.read_event_log(spark, inputs))
    sessions = ss.city_sessions(short).withColumn("_n", F.size("events")) \
        .withColumn("_passive", ss.passive_of_events(F.col("events"))) \
        .withColumn("_kept", ss.keep_city_session(F.col("_passive"), seed, rate))
    sessions, obs = _observed(
        sessions, "city_sessions",
        F.count(F.lit(1)).alias("sessions"), F.sum("_n").alias("events_before"),
        F.count_if("_passive").alias("showers"), F.count_if(F.col("_passive") & ~F.col("_kept")).alias("showers_dropped"),
        F.sum(F.when(F.col("_kept"), F.col("_n")).otherwise(0)).alias("events_after"))
    kept = sessions.filter("_kept").withColumn("bucket", city_bucket(F.col("city"), n_buckets))
    writers.write_city_buckets(kept, output, ss.city_session_line(kept), files)
    return _counts(obs)


def run_user_sessions(spark: SparkSession, inputs: Paths, output: str, quarantine: str | None = None) -> dict:
    """Build one time-ordered session per user from click logs and store them as Avro key/value records.

    The output is what :func:`run_classify_and_sample`, :func:`run_subtype_stats_rollup` and
    :func:`run_vin_report` read. Malformed lines are left out and, if asked for, written with their
    reason. Returns the lines read, the malformed ones, and the sessions and events stored.
    """
    raw = readers.read_event_log(spark, inputs)
    checked, lines = _observed(ev.with_rejection_reason(raw), "log_lines", F.count(F.lit(1)).alias("lines"),
                               F.count("reason").alias("malformed"))
    sessions = ss.user_sessions(ev.typed_events(checked.filter(F.col("reason").isNull())))
    sessions, stored = _observed(sessions, "user_sessions", F.count(F.lit(1)).alias("sessions"),
                                 F.sum(F.size("events")).alias("events"))
    writers.write_session_records(ss.as_session_records(sessions), output)
    if quarantine:
        ev.event_log_quarantine(raw).write.parquet(quarantine)
    return _counts(lines) | _counts(stored)


def run_classify_and_sample(spark: SparkSession, inputs: Paths, output: str, fmt: str = "avro",
                            seed: int = ss.DEFAULT_SEED) -> dict:
    """Type stored sessions, sample clickers and showers, write one Avro output per type.

    Returns the sessions read, written, rejected by the sampler and oversized: in all, and for each
    type as ``clicker_read``, ``clicker_written`` and so on.
    """
    marked = ss.mark_sampled_sessions(readers.read_session_records(spark, inputs, fmt), seed)
    counted = {"read": F.lit(True), "written": F.col("kept"), "rejected": ~F.col("kept"), "oversized": F.col("oversized")}
    totals = [F.count_if(which).alias(name) for name, which in counted.items()]
    by_type = [F.count_if(which & (F.col("session_type") == kind)).alias(f"{kind}_{name}")
               for kind in SESSION_TYPES for name, which in counted.items()]
    marked, obs = _observed(marked, "classify", *totals, *by_type)
    writers.write_by_category(marked.filter("kept"), output)
    return _counts(obs)


def run_subtype_stats_rollup(spark: SparkSession, inputs: Paths, output: str, fmt: str = "avro") -> None:
    """Write ``{session_type, event_subtype}<TAB>{json statistics}`` lines."""
    stats = ss.subtype_stats_rollup(ss.record_summaries(readers.read_session_records(spark, inputs, fmt)))
    writers.write_json_text(stats, ["session_type", "event_subtype"],
                            ["session_count", "total_count", "sum_of_squares", "mean", "variance"], output)


def run_vin_report(spark: SparkSession, sessions: Paths, impressions: Paths, output: str,
                   quarantine: str | None = None, fmt: str = "avro") -> None:
    """Join stored-session activity with impression totals; write ``vin<TAB>{json}`` lines."""
    imp = readers.read_impressions(spark, impressions)
    activity = vh.vin_activity(vh.session_vin_features(readers.read_session_records(spark, sessions, fmt)))
    report = vh.vin_report(activity, vh.impression_totals(imp))
    writers.write_json_text(report, ["vin"], ["unique_users", "clicks", "edit_contact_form", "marketplace_srps",
                                              "marketplace_vdps"], output)
    if quarantine:
        vh.impression_quarantine(imp).write.parquet(quarantine)


def run_vin_report_from_log(spark: SparkSession, log: Paths, impressions: Paths, output: str,
                            quarantine: str | None = None) -> None:
    """From raw log and impressions to ``vin<TAB>{json counts}`` lines, quarantining both."""
    raw = readers.read_event_log(spark, log)
    imp = readers.read_impressions(spark, impressions)
    activity = vh.vin_activity(vh.log_vin_features(ev.parse_event_log(raw)))
    report = vh.vin_report(activity, vh.impression_totals(imp))
    writers.write_json_text(report, ["vin"], ["unique_users", "clicks", "edit_contact_form", "marketplace_srps",
                                              "marketplace_vdps"], output)
    if quarantine:
        ev.event_log_quarantine(raw).write.parquet(f"{quarantine}/event_log")
        vh.impression_quarantine(imp).write.parquet(f"{quarantine}/impressions")


def run_listing_reports(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Write the price, mileage and event reports of a listing CSV as single sorted CSV files."""
    listings = readers.read_listings(spark, inputs)
    writers.write_single_csv(vh.price_by_model(listings), ["make", "model"], f"{output}/price_by_model")
    writers.write_single_csv(vh.mileage_by_year(listings), ["year"], f"{output}/mileage_by_year")
    writers.write_single_csv(vh.events_by_vin(listings), ["vin", "event_type"], f"{output}/events_by_vin")


def run_email_index(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Write ``Role:address<TAB>id1,id2,...`` lines from one or several mail inputs."""
    idx = ix.email_address_index(ix.email_addresses(readers.read_lines(spark, inputs)))
    writers.write_kv_text(idx, F.concat_ws(":", "role", "address"), F.array_join("message_ids", ","), output)


def run_verse_indexes(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Write ``(word,[ref, ...])`` lines by word and ``(word::n,[ref, ...])`` lines by frequency."""
    words = ix.verse_words(readers.read_lines(spark, inputs))
    by_word = ix.verse_index_by_word(words)
    line = F.format_string("(%s,[%s])", F.col("word"), F.array_join("refs", ", "))
    by_word.select(line.alias("value"), "position").orderBy("position").select("value") \
        .write.text(f"{output}/by_word")
    by_freq = ix.verse_index_by_frequency(words)
    line = F.format_string("(%s::%d,[%s])", F.col("word"), F.col("n_refs"), F.array_join("refs", ", "))
    by_freq.select(line.alias("value"), "position").orderBy("position").select("value") \
        .write.text(f"{output}/by_frequency")


def runs() -> dict[str, Callable]:
    """Every run by name, without the leading ``run_``."""
    return {name.removeprefix("run_"): fn for name, fn in sorted(globals().items()) if name.startswith("run_")}
