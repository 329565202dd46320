"""Live kline messages: parsing JSON payloads into typed bar snapshots.

Each message is a full snapshot of a symbol's running one-minute bar, either
bare (``{"e":"kline", ..., "k":{...}}``) or wrapped (``{"stream":..,
"data":{...}}``). The keys of ``k`` differ only by case (``t``/``T``,
``v``/``V``, ``q``/``Q``), so objects are parsed as case-sensitive
``map<string,string>`` rather than structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.bars import parse_number
from barsmith.functions.epochs import epoch_to_timestamp, parse_epoch

KLINE_KEYS = ["t", "T", "s", "o", "h", "l", "c", "v", "q", "n", "V", "Q", "x"]
NUMBER_KEYS = ["o", "h", "l", "c", "v", "q", "n", "V", "Q"]

SNAPSHOT_COLUMNS = [
    "symbol", "open_time", "close_time", "open", "high", "low", "close", "volume", "quote_volume",
    "num_trades", "taker_buy_base_volume", "taker_buy_quote_volume", "is_closed",
]

# The message shape: an optional "data" wrapper around the event, and the
# running bar "k" as a case-sensitive map.
MESSAGE_SCHEMA = "struct<data: struct<k: map<string,string>>, k: map<string,string>>"


def read_message(payload: Column) -> Column:
    """The parsed ``message`` of a payload and ``whole``, which is null unless all of the text is JSON.

    The JSON reader ignores what follows a value. So the payload is read as one
    field of an object, and the text is whole if the next field is found too.
    """
    text = F.concat(F.lit('{"message":'), payload, F.lit(',"whole":1}'))
    return F.from_json(text, f"struct<message: {MESSAGE_SCHEMA}, whole: int>")


def parse_messages(messages: DataFrame, payload: str = "payload", keep_payload: bool = True) -> DataFrame:
    """Adds the typed snapshot columns and ``reject_reason`` (null when the
    message parsed): 'invalid_json', 'no_kline' or 'missing_field'.

    Each payload is parsed once, inside a generator: a generator's output is a
    plan boundary, so later filters read the parsed map instead of having the
    JSON parse inlined into every use of it. With ``keep_payload=False`` the
    raw text is kept only for rejected messages.
    """
    # Pasted into an array, text that closes the object around it early is no JSON or more than one element.
    elements = F.json_array_length(F.concat(F.lit("["), F.col(payload), F.lit(",1]")))
    staged = messages.select("*", F.inline(F.array(F.struct(read_message(F.col(payload)).alias("_m"), elements.alias("_n")))))
    k = F.coalesce(F.col("_m.message.data.k"), F.col("_m.message.k"))
    # Functions over all keys and all numbers, as the same steps spelled out for each of them
    # make a generated method that is too long for the JVM to compile.
    complete = F.forall(F.array(*[F.lit(key) for key in KLINE_KEYS]), lambda key: k[key].isNotNull())
    numbers = F.transform(F.array(*[k.getItem(key) for key in NUMBER_KEYS]), parse_number)
    invalid = F.col("_m.message").isNull() | F.col("_m.whole").isNull() | ~F.col("_n").eqNullSafe(2)
    reason = F.when(invalid, "invalid_json").when(k.isNull(), "no_kline").when(~complete, "missing_field")

    def number(key: str) -> Column:
        return F.get(numbers, F.lit(NUMBER_KEYS.index(key)))

    typed = [
        k.getItem("s").alias("symbol"),
        epoch_to_timestamp(parse_epoch(k.getItem("t"))).alias("open_time"),
        epoch_to_timestamp(parse_epoch(k.getItem("T"))).alias("close_time"),
        number("o").alias("open"),
        number("h").alias("high"),
        number("l").alias("low"),
        number("c").alias("close"),
        number("v").alias("volume"),
        number("q").alias("quote_volume"),
        number("n").try_cast("bigint").alias("num_trades"),
        number("V").alias("taker_buy_base_volume"),
        number("Q").alias("taker_buy_quote_volume"),
        F.lower(F.trim(k.getItem("x"))).try_cast("boolean").alias("is_closed"),
    ]
    carried = [
        F.when(reason.isNotNull(), F.col(c)).alias(c) if (c == payload and not keep_payload) else F.col(c)
        for c in messages.columns
    ]
    return staged.select(*carried, *typed, reason.alias("reject_reason"))


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Parsed snapshots with ``msg_id`` and ``received_at``; rejects dropped."""
    parsed = parse_messages(messages)
    return parsed.where(F.col("reject_reason").isNull()).select("msg_id", "received_at", *SNAPSHOT_COLUMNS)


def rejected_ticks(messages: DataFrame) -> DataFrame:
    """Messages that did not parse, with the reason, for the quarantine table."""
    parsed = parse_messages(messages)
    return parsed.where(F.col("reject_reason").isNotNull()).select(*messages.columns, "reject_reason")
