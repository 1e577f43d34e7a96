"""Parse JSON messages from the live feed into cleaned payment events."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import is_non_empty
from tillhouse.layers import silver
from tillhouse.sources.schemas import PAYMENT_COLUMNS, SCHEMAS

# Maximum delay between payment creation and publication before a message counts as late.
MAX_DELAY = datetime.timedelta(hours=1)

_ENVELOPE_SCHEMA = (
    f"items array<{SCHEMAS['raw_payments'].simpleString()}>, damage string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``accepted``, ``on_time`` and the payment columns, cleaned with the silver layer's rules.

    A message is accepted if its payload is exactly one JSON object with a ``payment_id``;
    otherwise its payment columns are null. An accepted message is on time if it has a
    ``created_at`` and was published no more than ``MAX_DELAY`` after it.
    """
    # Spark's JSON parser ignores trailing content after a complete value. Append a sentinel record
    # that the parser only reaches if the payload is exactly one well-formed value.
    sentinel = F.xxhash64("payload").cast("string")
    envelope = F.concat(
        F.lit('{"items":['),
        "payload",
        F.lit(',{"payment_id":"'),
        sentinel,
        F.lit('"}]}'),
    )
    # Wrap in a generator to parse the JSON once; otherwise each downstream filter would reparse it.
    parsed_df = messages.select(
        "*",
        F.inline(
            F.array(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))
        ),
    )

    payment = F.get("items", 0)
    is_accepted = F.col("accepted")
    is_well_formed = F.isnull("damage") & F.get("items", 1)["payment_id"].eqNullSafe(
        sentinel
    )
    raw_df = parsed_df.withColumn(
        "accepted", is_well_formed & is_non_empty(payment["payment_id"])
    ).withColumns({name: payment[name] for name in PAYMENT_COLUMNS})
    events = silver.standardize_payments(
        silver.with_created_time(raw_df), *messages.columns, is_accepted
    )
    is_on_time = is_accepted & (
        F.col("published_at") <= F.col("created_at") + F.lit(MAX_DELAY)
    )
    return events.select(
        *messages.columns,
        is_accepted,
        F.coalesce(is_on_time, F.lit(False)).alias("on_time"),
        *(F.when(is_accepted, F.col(name)).alias(name) for name in PAYMENT_COLUMNS),
    )
