"""Column expressions: payload decoding, JSON parsing, keys, dates and numbers.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
Spark functions, so it runs inside whole-stage code generation and works the
same on batch and streaming DataFrames.
"""

from tidewater.functions.payload import (decode_payload, envelope_metadata_map, envelope_row_image,
                                         flat_row_image, json_object, pick_field, trade_message,
                                         object_has_key)
from tidewater.functions.values import (cast_date, day_hour, decimal_money, epoch_seconds,
                                        epoch_to_datetime, lenient_add, lenient_number,
                                        partition_path, plain_double_text, record_key, year_month)

__all__ = [
    "decode_payload", "json_object", "trade_message", "envelope_row_image", "flat_row_image",
    "envelope_metadata_map", "pick_field", "object_has_key", "cast_date", "day_hour",
    "decimal_money", "epoch_seconds", "epoch_to_datetime", "lenient_add", "lenient_number",
    "partition_path", "plain_double_text", "record_key", "year_month",
]
