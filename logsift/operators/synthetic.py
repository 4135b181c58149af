"""Correlated synthetic log traffic, generated across the cluster.

Row ids of a run are cut into blocks of ``B = max(11, ceil(1 / error_cap))``
rows. Each complete block ends with one error whose 2 to 8 immediately
preceding rows are its context and share its tracking id; every other row is
a lone non-error message on a track of its own. An incomplete last block holds
no error and an error cap of 0 gives none, so the error share never passes
the cap and the row count is exact.

Every field is a pure function of ``(seed, run_id, row_id)`` built from
hashes, so a run gives the same rows however the work is split. Runs are cut
into chunks of row ids that are spread over tasks before they are expanded,
so one large run is generated by many tasks, not one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.lines import render_line
from logsift.functions.payloads import encode_payload, payload_ts_text

# Levels of generated non-error messages, chosen evenly by hash.
CONTEXT_LEVELS = ("trace", "debug", "info", "warn", "fatal")

# Threads and source files named in generated envelopes.
THREADS = ("main", "worker-1", "worker-2", "worker-3", "scheduler-1")
LOCATIONS = ("OrderService.java", "PaymentClient.java", "StockLedger.java", "CartController.java")

DEFAULT_START = "2026-03-02 00:00:00"
DEFAULT_CHUNK_ROWS = 100_000


def _h(*parts: Column) -> Column:
    return F.xxhash64(*parts)


def _pick(values: tuple[str, ...], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def block_size(error_cap: Column) -> Column:
    """Rows per block for an error cap; null when the cap allows no errors."""
    return F.when(error_cap > 0, F.greatest(F.lit(11), F.ceil(F.lit(1.0) / error_cap).cast("bigint")))


def _row_ids(runs: DataFrame, chunk_rows: int) -> DataFrame:
    chunks = runs.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("rows") - 1) / chunk_rows).cast("bigint"))).alias("_chunk")
    ).where(F.col("rows") > 0)
    # A fixed partition count: adaptive execution would otherwise merge this
    # tiny table into one partition and one task would expand every chunk.
    tasks = max(1, runs.sparkSession.sparkContext.defaultParallelism)
    spread = chunks.repartition(tasks)
    first = F.col("_chunk") * F.lit(chunk_rows)
    last = F.least(first + F.lit(chunk_rows), F.col("rows")) - F.lit(1)
    return spread.select("*", F.explode(F.sequence(first, last)).alias("row_id")).drop("_chunk")


def _track_uuid(seed: Column, run_id: Column, track: Column) -> Column:
    """UUID-shaped text: 64 hashed bits, then the track number, so ids never repeat in a run."""
    head = F.lpad(F.lower(F.hex(_h(seed, run_id, track, F.lit("track")))), 16, "0")
    tail = F.lpad(F.lower(F.hex(track)), 16, "0")
    return F.concat_ws(
        "-",
        F.substring(head, 1, 8),
        F.substring(head, 9, 4),
        F.concat(F.lit("4"), F.substring(head, 14, 3)),
        F.concat(F.lit("8"), F.substring(tail, 2, 3)),
        F.substring(tail, 5, 12),
    )


MAX_WORDS = 15


# Syllables of invented body words; every pair of them is one word of the vocabulary.
SYLLABLES = ("ka", "lo", "mi", "nep", "ost", "pel", "qui", "ris", "sor", "tal", "ul", "vor", "wam", "yor", "zen", "dan")
VOCABULARY = tuple(a + b for a in SYLLABLES for b in SYLLABLES)


def _body(seed: Column, run_id: Column, row_id: Column) -> Column:
    """5 to 15 words of the vocabulary, single spaces between them.

    Two 64-bit hashes give 16 bytes; byte ``i`` picks word ``i``, and the
    last byte the word count. Shifts and masks keep the generated code small.
    """
    vocabulary = F.array(*[F.lit(w) for w in VOCABULARY])
    hashes = [_h(seed, run_id, row_id, F.lit(f"body-{k}")) for k in range(2)]

    def byte(i: int) -> Column:
        return F.shiftright(hashes[i // 8], 8 * (i % 8)).bitwiseAND(F.lit(255))

    words = [F.element_at(vocabulary, (byte(i) + 1).cast("int")) for i in range(MAX_WORDS)]
    n_words = (F.pmod(byte(15), F.lit(11)) + F.lit(5)).cast("int")
    return F.array_join(F.slice(F.array(*words), F.lit(1), n_words), " ")


def synthetic_logs(runs: DataFrame, start: str = DEFAULT_START, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Messages for each run: ``run_id, row_id, level, trackId, body, ts`` (plus ``event_time``).

    ``runs`` has ``run_id, rows, rate, error_cap, error_delay_ms, seed``.
    Row ``i`` is logged ``i / rate`` seconds after ``start``; an error is
    logged ``error_delay_ms`` after that, so it follows each of its context
    rows by at least the delay. Each step is its own projection, so values
    used several times (block size, event time) are
    computed once per row.
    """
    seed, run_id, row_id = F.col("seed"), F.col("run_id"), F.col("row_id")
    ids = _row_ids(runs, chunk_rows).select(
        "run_id", "row_id", "seed", "rows", "rate", "error_delay_ms", block_size(F.col("error_cap")).alias("_b")
    )
    b = F.col("_b")
    placed = ids.select(
        "*",
        F.floor(row_id / b).alias("_block"),
        F.pmod(row_id, b).alias("_pos"),
    ).select(
        "*",
        F.coalesce((F.col("_block") + F.lit(1)) * b <= F.col("rows"), F.lit(False)).alias("_complete"),
        (F.pmod(_h(seed, run_id, F.col("_block"), F.lit("context")), F.lit(7)) + F.lit(2)).alias("_context_len"),
    )
    pos, complete = F.col("_pos"), F.col("_complete")
    is_error = complete & (pos == b - F.lit(1))
    in_track = complete & (pos >= b - F.lit(1) - F.col("_context_len")) & (pos < b - F.lit(1))
    roles = placed.select(
        "run_id", "row_id", "seed", "rate", "error_delay_ms",
        F.coalesce(is_error, F.lit(False)).alias("_is_error"),
        F.when(F.coalesce(is_error | in_track, F.lit(False)), F.col("_block") * b + b - F.lit(1)).otherwise(row_id).alias("_track"),
    )
    err = F.col("_is_error")
    level = F.when(err, F.lit("error")).otherwise(_pick(CONTEXT_LEVELS, _h(seed, run_id, row_id, F.lit("level"))))
    offset_us = (row_id.cast("double") * F.lit(1_000_000.0) / F.col("rate")).cast("bigint") + F.when(
        err, F.col("error_delay_ms") * F.lit(1000)
    ).otherwise(F.lit(0))
    event_time = F.timestamp_micros(F.unix_micros(F.to_timestamp(F.lit(start))) + offset_us)
    fields = roles.select(
        "run_id",
        "row_id",
        level.alias("level"),
        _track_uuid(seed, run_id, F.col("_track")).alias("trackId"),
        event_time.alias("event_time"),
        "seed",
    )
    return fields.select(
        "run_id",
        "row_id",
        "level",
        "trackId",
        _body(seed, run_id, row_id).alias("body"),
        payload_ts_text(F.col("event_time")).alias("ts"),
        "event_time",
    )


def render_generated(messages: DataFrame) -> DataFrame:
    """Generated messages as raw pattern-layout lines: ``run_id, row_id, value``.

    The envelope level is the upper-cased payload level and the envelope time
    the message time cut to whole seconds; the message is the JSON payload.
    """
    seed = F.col("run_id")
    thread = _pick(THREADS, _h(seed, F.col("row_id"), F.lit("thread")))
    line_no = F.pmod(_h(seed, F.col("row_id"), F.lit("line")), F.lit(400)) + F.lit(1)
    location = F.concat(_pick(LOCATIONS, _h(seed, F.col("row_id"), F.lit("file"))), F.lit(":"), line_no.cast("string"))
    payload = encode_payload(F.col("level"), F.col("trackId"), F.col("body"), F.col("ts"))
    line = render_line(F.date_trunc("second", F.col("event_time")), F.col("level"), thread, location, payload)
    return messages.select("run_id", "row_id", line.alias("value"))


def generated_level_mix(messages: DataFrame) -> DataFrame:
    """Per run: message counts per level and the error share."""
    counts = messages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("level") == F.lit(name)).alias(name) for name in ("trace", "debug", "warn", "info", "error", "fatal")],
    )
    share = F.try_divide(F.col("error").cast("double"), F.col("total").cast("double"))
    return counts.select("*", share.alias("error_share"))

