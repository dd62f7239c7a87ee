"""Tests for the CLI and its config file. Addresses and passwords are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from galley.cli import main
from galley.config import Config, ConfigError
from galley.jobs import all_jobs
from tests.building import make_customer, deliver, message, order, make_order_payload
from tests.comparing import rows

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "galley.example.toml"


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("galley.cli.build_session", lambda settings: spark)


@pytest.fixture
def settings_file(tmp_path) -> str:
    source_dir = deliver(
        tmp_path / "raw", customers=[make_customer()], historical_orders=[order()]
    )
    config_text = f"""
        warehouse = {{ root = "{tmp_path}/warehouse", name = "{tmp_path.name}" }}
        source.folder = "{source_dir}"
        topic.folder = "{source_dir}"
        reviews.word_lists = true
    """
    (tmp_path / "galley.toml").write_text(config_text)
    return str(tmp_path / "galley.toml")


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()


def test_every_job_is_documented():
    job_docs = (EXAMPLE_CONFIG_PATH.parent / "docs/jobs.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"**{name}**" not in job_docs] == []


def test_run_accepts_date_option_and_writes_output(spark, tiny_dir, tmp_path):
    main(
        [
            "run",
            "forecast_restaurant_revenue",
            tiny_dir,
            "--set",
            "start=2026-02-01",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/out").selectExpr("min(forecast_date)")
    ) == [(date(2026, 2, 1),)]


@pytest.mark.parametrize(
    ("option", "hint"),
    [("begin=2026-02-01", "it has: start"), ("start=soon", "start: Invalid")],
)
def test_invalid_option_exits_with_error_message(tiny_dir, capsys, option, hint):
    with pytest.raises(SystemExit):
        main(["run", "forecast_restaurant_revenue", tiny_dir, "--set", option])
    assert hint in capsys.readouterr().err


def test_refresh_load_and_erase_commands_share_a_warehouse(
    spark, settings_file, tmp_path, capsys
):
    main(["refresh", "--config", settings_file])
    assert rows(
        spark.sql(
            f"SELECT customer_id, total_orders FROM {tmp_path.name}_gold.customer_360"
        )
    ) == [("C1", 1)]

    (tmp_path / "uploads/7").mkdir(parents=True)
    (tmp_path / "uploads/7/menu_items.csv").write_text(
        "restaurant_id,item_id,price\nR1,I1,9\n"
    )
    main(["load-menus", f"{tmp_path}/uploads", "--config", settings_file])
    main(["refresh", "--config", settings_file])
    assert rows(
        spark.sql(f"SELECT price, drop_id FROM {tmp_path.name}_silver.dim_menu_items")
    ) == [(9, 7)]

    main(["ledger", "--config", settings_file, "--rows", "99"])
    assert capsys.readouterr().out.count("valid_item_count") == 2

    main(["erase", f"{tmp_path}/raw/customers.parquet", "--config", settings_file])
    assert spark.table(f"{tmp_path.name}_gold.customer_360").isEmpty()


def test_lexicon_classifier_requires_opt_in(spark):
    with pytest.raises(ConfigError, match="word_lists"):
        Config().review_analysis(spark)


def test_streaming_job_reads_configured_topic(spark, settings_file, tmp_path):
    deliver(tmp_path / "raw", order_events=[message(0, make_order_payload("live"))])
    main(
        [
            "run",
            "stream_order_status",
            deliver(tmp_path / "archive"),
            "--config",
            settings_file,
        ]
    )
    assert rows(
        spark.sql(f"SELECT order_id, stage FROM {tmp_path.name}_gold.order_status")
    ) == [("live", "pending")]


def test_loads_csv_and_lists_superseded_versions(settings_file, tmp_path, capsys):
    (tmp_path / "uploads/1").mkdir(parents=True)
    (tmp_path / "uploads/1/customers.csv").write_text("customer_id\nC1\n")
    for _ in range(2):
        main(["load-csv", f"{tmp_path}/uploads", "--config", settings_file])
    assert "loaded" in capsys.readouterr().out
    main(["superseded", "--config", settings_file])
    assert (
        f"{tmp_path}/warehouse/staging/customers/v000000001"
        in capsys.readouterr().out.splitlines()
    )


def test_example_config_defines_database_source_and_kafka_topic(spark, monkeypatch):
    config = Config.load(EXAMPLE_CONFIG_PATH)
    with pytest.raises(ConfigError, match="CHAIN_DB_PASSWORD"):
        config.open_source(spark)
    monkeypatch.setenv("CHAIN_DB_PASSWORD", "made-up")
    monkeypatch.setenv("CHAIN_TOPIC_PASSWORD", "made-up")
    source = config.open_source(spark)
    topic = config.open_topic(spark)
    assert (source.options["password"], source.ranges["historical_orders"].count) == (
        "made-up",
        64,
    )
    assert (topic.name, topic.messages_per_batch) == ("orders", 50_000)


@pytest.mark.parametrize(
    ("text", "hint"), [("[warehose]", "warehose"), ("root = ", "Cannot read")]
)
def test_invalid_config_file_raises_descriptive_error(tmp_path, text, hint):
    (tmp_path / "galley.toml").write_text(text)
    with pytest.raises(ConfigError, match=hint):
        Config.load(tmp_path / "galley.toml")
