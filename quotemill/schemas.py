"""Schema definitions for the tables and messages in the quote feed."""

PRICE_FIELDS = ("price", "high", "low", "open")
QUOTE_FIELDS = ("symbol", *PRICE_FIELDS, "timestamp")
POSITION_FIELDS = ("topic", "msg_partition", "msg_offset")
SEND_ORDER_FIELDS = ("msg_time", *POSITION_FIELDS)
BAR_FIELDS = ("bar_open", "bar_high", "bar_low", "bar_close", "n_quotes")

WATCHLIST_SCHEMA = "symbol STRING"
RESPONSE_SCHEMA = (
    "request_id BIGINT, symbol STRING, status INT, body STRING, failure STRING, "
    "fetched_at TIMESTAMP"
)
POSITION_SCHEMA = "topic STRING, msg_partition BIGINT, msg_offset BIGINT"
MESSAGE_SCHEMA = f"{POSITION_SCHEMA}, msg_time TIMESTAMP, msg_time_type INT, msg_key BINARY, msg_value BINARY"
PROGRESS_SCHEMA = "batch_id BIGINT, topic STRING, msg_partition BIGINT, end_offset BIGINT, committed_at TIMESTAMP"
LANDED_SCHEMA = (
    "symbol STRING, price FLOAT, high FLOAT, low FLOAT, open FLOAT, timestamp STRING"
)
LANDED_BY_DAY_SCHEMA = f"{LANDED_SCHEMA}, day DATE"
QUOTE_SCHEMA = (
    "symbol STRING, price FLOAT, high FLOAT, low FLOAT, open FLOAT, timestamp TIMESTAMP"
)
SERVING_SCHEMA = "symbol STRING, price DOUBLE, high DOUBLE, low DOUBLE, open DOUBLE, timestamp TIMESTAMP"
BAR_SCHEMA = (
    "symbol STRING, period_start TIMESTAMP, bar_open FLOAT, bar_high FLOAT, bar_low FLOAT, "
    "bar_close FLOAT, n_quotes BIGINT"
)
