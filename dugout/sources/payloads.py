"""Landed payloads: decoding, line splitting and quarantine rules.

A payload is one fetched web body stored as raw bytes with the table it is
meant for (``source_table``) and the run it belongs to (``run_date``).  Every
rule here is a per-row expression over the body, so parsing is a narrow,
shuffle-free stage whose parallelism comes from the number of payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.partitions import deal_out
from dugout.schemas import DFS_COLUMNS, PAYLOADS_SCHEMA, STAT_EXPORT_TABLES

# Markers of the salary page's semicolon section.
SALARY_START = "semicolons(;)</P><hr><P>"
SALARY_END = "<hr><center>Statistical"

# Markers of the tracking page's embedded array.
SCRIPT_ARRAY_START = "var leaderboard_data = "
SCRIPT_ARRAY_END = "];"

# Start of the legend that follows the game log's data.
GAME_LOG_LEGEND = "\n*-ADI"

SALARY_TABLES = ("draftkings", "fanduels")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed-payload table with its declared schema."""
    return spark.read.schema(PAYLOADS_SCHEMA).parquet(path)


def decode_latin1(body) -> Column:
    """Bytes to text, each byte becoming the character of the same code point (ISO-8859-1)."""
    body = F.col(body) if isinstance(body, str) else body
    return F.decode(body, "ISO-8859-1")


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``text``, the body read as ISO-8859-1."""
    return payloads.select("payload_id", "source_table", "run_date", decode_latin1("body").alias("text"))


def in_landing_order(payloads: DataFrame) -> DataFrame:
    """Payloads whose ``payload_id`` also holds when they landed, so that a later one has the greater id.

    Parsers pass the id on as it is, so that their rows can be put in order.
    """
    return payloads.withColumn("payload_id", F.struct("landed_at", "payload_id"))


def nonblank_lines(text) -> Column:
    """Lines split on CR LF or LF, blank lines skipped."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(text, r"\r?\n", -1), lambda x: F.trim(x) != "")


def data_lines(lines: Column) -> Column:
    """Every line after the header."""
    return F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))


def csv_field_count(line) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counted."""
    line = F.col(line) if isinstance(line, str) else line
    unquoted = F.regexp_replace(line, r'"[^"]*+(?:""[^"]*+)*+"', "")
    return F.size(F.split(unquoted, ",", -1))


def game_log_text(text) -> Column:
    """The game log without its legend: cut before the first LF followed by '*-ADI'."""
    text = F.col(text) if isinstance(text, str) else text
    legend = F.instr(text, GAME_LOG_LEGEND)
    return F.when(legend > 0, F.substring(text, F.lit(1), legend - 1)).otherwise(text)


def _map_of(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def reject_reason(source_table, text) -> Column:
    """Why a payload cannot be parsed, or NULL when it can.

    Rejected: a missing or empty body; a statistics export or game log whose
    header's field count differs from the configured one (a game-log header
    may end in one empty field); a salary page without its section markers;
    a tracking page without its array markers; betting lines with no
    complete record naming a team; a forecast page with no complete block.
    """
    from dugout.sources.betting_lines import is_team_record, record_candidates
    from dugout.sources.weather_page import block_is_complete, split_blocks

    st = F.col(source_table) if isinstance(source_table, str) else source_table
    text = F.col(text) if isinstance(text, str) else text
    header = F.try_element_at(nonblank_lines(text), F.lit(1))
    log_header = F.try_element_at(nonblank_lines(game_log_text(text)), F.lit(1))
    expected = F.try_element_at(_map_of({t: len(c) for t, c in STAT_EXPORT_TABLES.items()}), st)
    log_fields = F.split(log_header, ":", -1)
    log_ok = (F.size(log_fields) == len(DFS_COLUMNS)) | (
        (F.size(log_fields) == len(DFS_COLUMNS) + 1) & (F.element_at(log_fields, -1) == "")
    )
    salary_start = F.instr(text, SALARY_START)
    salary_tail = F.substring(text, salary_start + len(SALARY_START), F.length(text))
    script_start = F.instr(text, SCRIPT_ARRAY_START + "[")
    script_tail = F.substring(text, script_start + len(SCRIPT_ARRAY_START), F.length(text))
    return (
        F.when(text.isNull(), F.lit("missing body"))
        .when(text == "", F.lit("empty body"))
        .when(
            expected.isNotNull() & (header.isNull() | (csv_field_count(header) != expected)),
            F.concat(
                F.lit("header has "),
                F.coalesce(csv_field_count(header).cast("string"), F.lit("no")),
                F.lit(" fields, expected "),
                expected.cast("string"),
            ),
        )
        .when(
            (st == "dfs") & (log_header.isNull() | ~log_ok),
            F.concat(
                F.lit("header has "),
                F.coalesce(F.size(log_fields).cast("string"), F.lit("no")),
                F.lit(f" fields, expected {len(DFS_COLUMNS)}"),
            ),
        )
        .when(st.isin(*SALARY_TABLES) & (salary_start == 0), F.lit("missing salary section start"))
        .when(st.isin(*SALARY_TABLES) & (F.instr(salary_tail, SALARY_END) == 0), F.lit("missing salary section end"))
        .when((st == "statcast_batters") & (script_start == 0), F.lit("missing leaderboard array"))
        .when(
            (st == "statcast_batters") & (F.instr(script_tail, SCRIPT_ARRAY_END) == 0),
            F.lit("unterminated leaderboard array"),
        )
        .when((st == "vegas_lines") & ~F.exists(record_candidates(text), is_team_record), F.lit("no complete betting record"))
        .when((st == "weather_today") & ~F.exists(split_blocks(text), block_is_complete), F.lit("no complete forecast block"))
        .when(
            ~(st.isin(*STAT_EXPORT_TABLES, "dfs", *SALARY_TABLES, "statcast_batters", "vegas_lines", "weather_today")),
            F.lit("unknown source table"),
        )
    )


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Decoded payloads with their quarantine ``reason`` (NULL for parseable ones).

    Parsing cost follows payload size; see :func:`dugout.operators.partitions.deal_out`
    for a table that is stored in few row groups.
    """
    decoded = decode_payloads(deal_out(payloads))
    return decoded.withColumn("reason", reject_reason("source_table", "text"))


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """One row per quarantined payload: id, table, run date and reason."""
    return (
        classify_payloads(payloads)
        .where(F.col("reason").isNotNull())
        .select("payload_id", "source_table", "run_date", "reason")
    )


def accepted(classified: DataFrame, *source_tables: str) -> DataFrame:
    """Parseable payloads of the given tables."""
    return classified.where(F.col("reason").isNull() & F.col("source_table").isin(*source_tables))
