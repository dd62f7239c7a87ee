"""Column expressions for order lines and sales channels."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    concat,
    lit,
    struct,
    transform,
    when,
)

from galley.functions.json_text import parse_json_strict, struct_ddl
from galley.functions.money import cast_to_total, to_money
from galley.schemas import ORDER_LINE_FIELDS

# Maps each sales channel to its order_type values.
CHANNELS = {
    "dine_in": ("dine_in", "dine-in"),
    "takeaway": ("takeaway",),
    "delivery": ("delivery",),
}

PRICE_FIELDS = ("unit_price", "subtotal")


def parse_items(
    items: Column, fields: Iterable[str] = tuple(ORDER_LINE_FIELDS)
) -> Column:
    """Parse `items` into an array of order line structs.

    `items` is a JSON array of objects; a single object is treated as one line and anything else yields null. Pass a
    subset of the order line schema as `fields` to skip converting the other fields.
    """
    line_schema = struct_ddl({name: ORDER_LINE_FIELDS[name] for name in fields})
    parsed_array = parse_json_strict(
        items, f"array<{line_schema}>", "forall({value}, line -> line IS NOT NULL)"
    )
    wrapped_object = when(items.rlike(r"^\s*\{"), concat(lit("["), items, lit("]")))
    return coalesce(
        parsed_array,
        parse_json_strict(wrapped_object, f"array<{line_schema}>", "size({value}) = 1"),
    )


def round_line_prices(lines: Column) -> Column:
    """Round the price fields of parsed order lines to cents."""

    def round_prices(line: Column) -> Column:
        fields = {
            name: to_money(line[name]) if name in PRICE_FIELDS else line[name]
            for name in ORDER_LINE_FIELDS
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return transform(lines, round_prices)


def item_count(items: Column) -> Column:
    """Return the number of order lines, including invalid ones, or null if `items` cannot be parsed."""
    return array_size(parse_items(items, fields=()))


def item_names(items: Column) -> Column:
    """Return the non-null item names, preserving line order."""
    return array_compact(parse_items(items, fields=["name"])["name"])


def line_total(lines: Column) -> Column:
    """Sum the subtotals of the lines produced by `round_line_prices`, returning 0 for an empty array."""
    return aggregate(
        lines,
        cast_to_total(lit(0)),
        lambda acc, line: cast_to_total(acc + cast_to_total(line["subtotal"])),
    )


def channel(order_type: Column) -> Column:
    """Normalize `order_type` to dine_in, takeaway or delivery. Any other value, including null, maps to `other`."""
    channel_cases = (
        when(order_type.isin(*aliases), name) for name, aliases in CHANNELS.items()
    )
    return coalesce(*channel_cases, lit("other"))
