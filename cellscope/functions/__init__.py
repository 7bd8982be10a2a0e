"""Column expressions: id rules, time parsing, whole numbers and CSV line fields.

Every helper returns a Spark ``Column`` built from built-in functions, so it
stays inside whole-stage code generation and is pushed through Catalyst.
"""

from cellscope.functions.ids import int32_subscriber_id, valid_subscriber_id
from cellscope.functions.numbers import whole_long
from cellscope.functions.times import epoch_seconds, usage_time

__all__ = [
    "valid_subscriber_id",
    "int32_subscriber_id",
    "whole_long",
    "usage_time",
    "epoch_seconds",
]
