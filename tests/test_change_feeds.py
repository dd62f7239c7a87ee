from decimal import Decimal

from galley.plans.changes import ChangeFeed, follow_dimension_changes
from galley.schemas import CUSTOMERS, MENU_ITEMS, TableSpec
from tests.building import make_customer, make_df
from tests.comparing import rows


def test_out_of_order_changes_are_applied_to_tables_with_different_keys(
    spark, warehouse
):
    def make_menu_item(item_id: str, price: int) -> dict:
        return {"restaurant_id": "R1", "item_id": item_id, "price": Decimal(price)}

    def make_feed(
        spec: TableSpec, changes: list[tuple], snapshot: list[dict] | None
    ) -> ChangeFeed:
        log_spec = TableSpec(
            f"{spec.name}_log",
            spec.key,
            spec.types | {"step": "bigint", "operation": "string"},
        )
        changes_df = make_df(
            spark,
            log_spec,
            [row | {"step": step, "operation": op} for step, op, row in changes],
        )
        log_table = warehouse.bronze.table(log_spec.name).append(changes_df)
        return ChangeFeed(
            spec,
            log_table.read_stream(),
            ["step"],
            snapshot and make_df(spark, spec, snapshot),
        )

    def apply_batch(
        customer_changes: list[tuple], menu_changes: list[tuple]
    ) -> tuple[list, list]:
        feeds = [
            make_feed(CUSTOMERS, customer_changes, [make_customer()]),
            make_feed(MENU_ITEMS, menu_changes, None),
        ]
        customers, menu = (
            spark.table(dim.catalog_name)
            for dim in follow_dimension_changes(feeds, warehouse.silver)
        )
        return rows(customers.select("customer_id", "city")), rows(
            menu.select("item_id", "price")
        )

    city_update = [
        (2, "update_before", make_customer()),
        (2, "update_after", make_customer(city="Birch")),
    ]
    expected = [("C1", "Birch")], [("I1", 45)]
    assert (
        apply_batch(
            city_update,
            [
                (1, "insert", make_menu_item("I1", 45)),
                (3, "delete", make_menu_item("I2", 9)),
            ],
        )
        == expected
    )
    assert (
        apply_batch(
            [(1, "update_after", make_customer(city="Cedar"))],
            [(2, "insert", make_menu_item("I2", 9))],
        )
        == expected
    )
    assert apply_batch(
        [(3, "delete", make_customer())], [(4, "insert", make_menu_item("I2", 8))]
    ) == ([], [("I1", 45), ("I2", 8)])
