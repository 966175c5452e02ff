"""Format and parse the log lines of the replay producer and the live scorer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.numbers import decimal_number, safe_divide
from cardsieve.functions.text import WHITE_SPACE_CLASS, is_filled, strip
from cardsieve.functions.times import utc_now
from cardsieve.operators.frames import computed_once, alias_columns
from cardsieve.operators.ordering import top_rows

PRODUCER = "producer"

# The replay producer's per-message log format, and the regex that matches it.
SENT_FORMAT = "[Producer] Sent [%s] transaction %s — $%.2f"
SENT_PATTERN = (
    r"\[Producer\] Sent \[(?:FRAUD|legit)\] transaction [A-Za-z0-9-]+ — \$[0-9.]+"
)

# The single-model scorer's per-message log format.
VERDICT_FORMAT = "[%s] [%s] %s — $%.2f [%s] Prob: %.4f"

# Errors from the log collector itself, unrelated to any service.
COLLECTOR_NOISE = ("No such container", "Error response")

# Matches a leading token that ends in Z, and the whitespace after it.
_TIMESTAMP_PATTERN = rf"\A[^{WHITE_SPACE_CLASS}]++(?<=Z)[{WHITE_SPACE_CLASS}]++"
_TAIL_PARTITION_GROUPS = 256


def _format_log_line(message: Column) -> Column:
    timestamp = F.date_format(utc_now(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    # Replace embedded line breaks so that each log entry stays on one line.
    return F.concat_ws(" ", timestamp, F.regexp_replace(message, "[\r\n]", " ")).alias(
        "line"
    )


def format_sent_lines(
    messages_df: DataFrame, is_fraud: Column, amount_col: str
) -> DataFrame:
    """Format one producer log line per replayed message, using its ID and amount as is."""
    label = F.when(is_fraud, "FRAUD").otherwise("legit")
    return messages_df.select(
        _format_log_line(
            F.format_string(SENT_FORMAT, label, "transaction_id", amount_col)
        )
    )


def matches_sent_pattern(line: Column) -> Column:
    """Return whether ``parse_lines`` can extract a transaction from a line; refunds do not match."""
    return line.rlike(SENT_PATTERN) & ~line.rlike("|".join(COLLECTOR_NOISE))


def format_verdict_lines(scored_df: DataFrame) -> DataFrame:
    """Format one scorer log line per scored payment."""
    verdict = F.when(F.col("flagged_fraud"), "FRAUD").otherwise("LEGIT")
    payment_cols = (
        F.coalesce("transaction_id", F.lit("N/A")),
        "amount",
        "merchant_category",
    )
    message = F.format_string(
        VERDICT_FORMAT, "scored_by", verdict, *payment_cols, "fraud_probability"
    )
    return scored_df.select(_format_log_line(message))


def clean_log_lines(logs_df: DataFrame) -> DataFrame:
    """Drop blank lines and log collector errors, and trim the remaining lines."""
    for noise in COLLECTOR_NOISE:
        logs_df = logs_df.filter(~F.col("line").contains(noise))
    return logs_df.filter(is_filled(F.col("line"))).withColumn(
        "line", strip(F.col("line"))
    )


def _extract_log_fields(lines_df: DataFrame) -> DataFrame:
    keep_cols = [name for name in lines_df.columns if name != "line"]
    line = F.col("line")
    timestamp_prefix = F.col("_lead")
    sent_match = F.col("_sent")
    tokens = F.when(sent_match != "", F.split(sent_match, " "))
    fields = {
        "stamp": F.when(timestamp_prefix != "", strip(timestamp_prefix)),
        "message": F.substr(line, F.length(timestamp_prefix) + 1),
        "kind": F.when(sent_match == "", "log").otherwise("transaction"),
        "label": F.btrim(tokens[2], F.lit("[]")),
        "transaction_id": tokens[4],
        "amount": decimal_number(F.btrim(tokens[6], F.lit("$"))),
    }
    return (
        computed_once(lines_df, "_sent", F.regexp_extract(line, SENT_PATTERN, 0))
        .withColumn("_lead", F.regexp_extract(line, _TIMESTAMP_PATTERN, 0))
        .select(*keep_cols, *alias_columns(fields))
    )


def parse_lines(logs_df: DataFrame) -> DataFrame:
    """Clean and parse log lines into a timestamp, a message and any sent transaction's fields."""
    return _extract_log_fields(clean_log_lines(logs_df))


def parse_sent_transactions(logs_df: DataFrame) -> DataFrame:
    """Parse the producer log lines that report a sent transaction."""
    lines_df = clean_log_lines(logs_df.filter(F.col("service") == PRODUCER))
    return _extract_log_fields(lines_df).filter(F.col("kind") == "transaction")


def filter_fraud_lines(logs_df: DataFrame) -> DataFrame:
    """Return the raw producer log lines tagged as fraud, including malformed ones."""
    is_fraud_line = (F.col("service") == PRODUCER) & F.col("line").rlike(
        r"(?i)\[FRAUD\]"
    )
    return logs_df.filter(is_fraud_line).select("line_id", "line")


def traffic_counters(logs_df: DataFrame) -> DataFrame:
    """Return one row with sent transaction counts, total and per label, and the fraud percentage."""
    total_count = F.count("*")
    fraud_count = F.count_if(F.col("label") == "FRAUD")
    agg_exprs = {
        "total_seen": total_count,
        "fraud_count": fraud_count,
        "legit_count": total_count - fraud_count,
        "fraud_rate": F.round(safe_divide(100 * fraud_count, total_count), 2),
    }
    return parse_sent_transactions(logs_df).agg(*alias_columns(agg_exprs))


def tail_by_service(logs_df: DataFrame, limit: int = 80) -> DataFrame:
    """Return each service's latest log lines, cleaned and parsed; ``place`` 1 is the newest.

    Logs are skewed towards one service, so lines are ranked per service and partition-based salt
    first, and only the top candidates are ranked per service. Only the final rows are parsed.
    """
    salt = F.spark_partition_id() % _TAIL_PARTITION_GROUPS
    lines_df = clean_log_lines(logs_df).withColumn("_spread", salt)
    for partition_cols in (("service", "_spread"), ("service",)):
        recency_window = Window.partitionBy(*partition_cols).orderBy(F.desc("line_id"))
        lines_df = lines_df.withColumn("place", F.row_number().over(recency_window))
        lines_df = lines_df.filter(F.col("place") <= limit)
    return _extract_log_fields(lines_df).select(
        "service", "place", "line_id", "message", "kind"
    )


def latest_sent_transactions(logs_df: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest transactions logged by the producer; ``place`` 1 is the newest."""
    latest_df = top_rows(parse_sent_transactions(logs_df), [F.desc("line_id")], limit)
    return latest_df.select(
        "place", "line_id", "stamp", "label", "transaction_id", "amount"
    )
