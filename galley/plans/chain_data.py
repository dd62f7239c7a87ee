"""The reporting star schema, either read from a warehouse or computed on the fly from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from galley.operators.columns import add_load_metadata
from galley.plans import facts
from galley.plans.bronze import BRONZE_ORDER_COLUMNS, union_orders
from galley.plans.dimensions import DIMENSIONS, PRIOR_SNAPSHOT_FILES, dimension
from galley.schemas import HISTORICAL_ORDERS, MODEL_REPLIES, REVIEWS, TableSpec
from galley.sources.interfaces import Topic
from galley.sources.parquet import ParquetFolder
from galley.sources.topic import FileTopic
from galley.sources.warehouse import Warehouse


class ChainData(ParquetFolder):
    """Lazy views over a data folder, each returning the same rows as the warehouse table of the same name."""

    def prior(self, spec: TableSpec) -> DataFrame:
        """Read the previous snapshot of a source table."""
        return ParquetFolder(self.spark, self.path, PRIOR_SNAPSHOT_FILES).read(spec)

    def topic(self) -> FileTopic:
        return FileTopic(self)

    def messages(self, topic: Topic | None = None) -> DataFrame:
        """Stream order messages from a live `topic` if given, otherwise from the folder's archive."""
        return (topic or self.topic()).read_stream()

    def history(self) -> DataFrame:
        return self.spread(self.read(HISTORICAL_ORDERS), HISTORICAL_ORDERS)

    def bronze_orders(self) -> DataFrame:
        """Return all messages and historical orders. The topic columns are included and are null for historical rows."""
        return union_orders(
            self.topic().read(),
            add_load_metadata(self.history(), HISTORICAL_ORDERS.name),
        )

    def fact_orders(self) -> DataFrame:
        return facts.fact_orders(self.bronze_orders())

    def fact_order_items(self) -> DataFrame:
        return facts.fact_order_items(self.bronze_orders())

    def order_facts(self) -> tuple[DataFrame, DataFrame]:
        return facts.order_facts(self.bronze_orders())

    def recorded_analysis(self, reviews: DataFrame) -> DataFrame:
        """Analyze reviews using the recorded model replies in the data folder."""
        return facts.analyze_from_replies(reviews, self.read(MODEL_REPLIES))

    def fact_reviews(self) -> DataFrame:
        return facts.fact_reviews(self.read(REVIEWS), self.recorded_analysis)


class StoredChain:
    """The `ChainData` views backed by a refreshed warehouse, read as plain column scans with no JSON parsing."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a source table from its silver dimension if it has one, otherwise from its latest bronze snapshot."""
        if spec in DIMENSIONS:
            return dimension(self.warehouse.silver, spec).read().select(*spec.columns)
        return self.warehouse.bronze.read(spec).select(*spec.columns)

    def bronze_orders(self) -> DataFrame:
        return (
            self.warehouse.bronze.table("orders").read().select(*BRONZE_ORDER_COLUMNS)
        )

    def fact_orders(self) -> DataFrame:
        return self.warehouse.silver.table("fact_orders").read()

    def fact_order_items(self) -> DataFrame:
        return self.warehouse.silver.table("fact_order_items").read()

    def order_facts(self) -> tuple[DataFrame, DataFrame]:
        return self.fact_orders(), self.fact_order_items()

    def fact_reviews(self) -> DataFrame:
        return self.warehouse.silver.table("fact_reviews").read()


def open_chain(spark: SparkSession, path: str) -> ChainData | StoredChain:
    """Open the star schema at `path`, which is either a warehouse root or a folder of raw tables."""
    warehouse = Warehouse(spark, path)
    return (
        StoredChain(warehouse)
        if warehouse.silver.table("fact_orders").exists()
        else ChainData(spark, path)
    )
