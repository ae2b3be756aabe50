"""Standing order-line, purchase and catalogue tables, brought up to date night by night.

A night loads the files that landed since the last one, appends their lines, adds new meals
to the catalogue and restates the monthly finance report for the months that this touches.
Everything it writes goes to new folders. One record, written last, says which folders make
up the tables. So a night that stops anywhere leaves the tables as they were, and running it
again does all of it again. One night runs at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizmetrics.functions.periods import period_start
from bizmetrics.operators.finance import monthly_books
from bizmetrics.session import write_table
from bizmetrics.sources import landing as ld
from bizmetrics.sources.tables import MEALS, ORDER_LINES, STOCK

RECORD = "night int, loads array<string>, order_lines array<string>, stock array<string>, meals string, report string"
REPORT = "period date, revenue decimal(38,2), cost decimal(38,2), profit decimal(38,2), orders bigint"


@dataclass
class Night:
    """What makes up the tables after a night: the loads and folders they consist of."""

    night: int = 0
    loads: list[str] = field(default_factory=list)
    order_lines: list[str] = field(default_factory=list)
    stock: list[str] = field(default_factory=list)
    meals: str | None = None
    report: str | None = None


class StandingTables:
    """The tables below the folder ``root``, as the last finished night left them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        try:
            nights = spark.read.schema(RECORD).parquet(f"{root}/nights")
            last = nights.orderBy(F.desc("night")).first()
        except AnalysisException:
            last = None
        self.last = Night(**last.asDict()) if last else Night()

    def order_lines(self) -> DataFrame:
        """All order lines, with the first day of their ``month``, by which they are stored."""
        return self._monthly("order_lines", self.last.order_lines, ORDER_LINES)

    def stock(self) -> DataFrame:
        """All purchases, with the first day of their ``month``, by which they are stored."""
        return self._monthly("stock", self.last.stock, STOCK)

    def meals(self) -> DataFrame:
        return self.spark.read.schema(MEALS).parquet(self.last.meals)

    def report(self) -> DataFrame:
        """The monthly finance report: ``period, revenue, cost, profit, orders``."""
        return self.spark.read.schema(REPORT).parquet(self.last.report)

    def rejects(self) -> DataFrame:
        """Landed lines that could not be loaded, with a reason."""
        return ld.rejected_rows(self.spark, self._landed)

    @property
    def _landed(self) -> str:
        return f"{self.root}/landed"

    def _monthly(self, name: str, folders: list[str], schema: T.StructType) -> DataFrame:
        parts = [T.StructField("added", T.StringType()), T.StructField("month", T.DateType())]
        read = self.spark.read.schema(T.StructType([*schema.fields, *parts])).option("basePath", f"{self.root}/{name}")
        return read.parquet(*folders).drop("added")

    def _write(self, name: str, rows: DataFrame, by_month: bool = False) -> str:
        path = f"{self.root}/{name}/added={uuid.uuid4().hex}"
        # Rebalancing gathers a month's rows in few files and splits months that hold many.
        write_table(rows.hint("rebalance", "month") if by_month else rows, path, ["month"] if by_month else None)
        return path

    def run_night(self, landing: DataFrame, order_lines: DataFrame, stock: DataFrame, meals: DataFrame) -> bool:
        """Bring the tables up to date with all files in ``landing``; false if none was new.

        The first night also takes over the opening tables: distinct ``order_lines``, all
        rows of ``stock``, and ``meals``, whose rows stay as they are. Later nights don't
        read ``order_lines`` and ``stock``.
        """
        for source in ("orders", "stock", "meals"):
            ld.load_feed(self.spark, landing, source, self._landed)
        files = ld.loaded_files(self.spark, self._landed)
        loads = sorted(r.run for r in files.select("run").distinct().collect())
        new, first = [run for run in loads if run not in self.last.loads], not self.last.night
        if not new and not first:
            return False

        landed = files.where(F.col("run").isin(new)).select("run", "file_name", F.col("landed_at").alias("received_at"))
        parsed = ld.read_parsed(self.spark, self._landed).where(F.col("status") == ld.LOADED)
        fresh = parsed.where(F.col("run").isin(new)).join(landed, ["run", "file_name"])
        new_lines = fresh.where("source = 'orders'").select(ORDER_LINES.names)
        new_stock = fresh.where("source = 'stock'").select(STOCK.names)
        if first:
            new_lines = order_lines.select(ORDER_LINES.names).distinct().unionByName(new_lines)
            new_stock = stock.select(STOCK.names).unionByName(new_stock)
        added = [
            self._write("order_lines", new_lines.withColumn("month", period_start("order_date")), by_month=True),
            self._write("stock", new_stock.withColumn("month", period_start("stocking_date")), by_month=True),
        ]
        added_meals = ld.latest_meals(parsed.where("source = 'meals'")).join(meals, "meal_id", "left_anti")
        catalogue = self._write("meals", meals.select(MEALS.names).unionByName(added_meals.select(MEALS.names)))

        now = StandingTables(self.spark, self.root)
        now.last = Night(
            self.last.night + 1, loads, [*self.last.order_lines, added[0]], [*self.last.stock, added[1]], catalogue
        )
        now.last.report = self._write("report", self._restated(now, *added))
        record = self.spark.createDataFrame([tuple(asdict(now.last).values())], RECORD)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/nights")
        self.last = now.last
        return True

    def _restated(self, now: StandingTables, lines_added: str, stock_added: str) -> DataFrame:
        """The report with the months of new rows, and of rows of new or changed meals, worked out again."""
        if not self.last.night:
            return monthly_books(now.order_lines(), now.stock(), now.meals())
        touched = self._monthly("order_lines", [lines_added], ORDER_LINES).select("month")
        touched = touched.union(self._monthly("stock", [stock_added], STOCK).select("month"))
        changed = now.meals().exceptAll(self.meals()).select("meal_id")
        if changed.head(1):
            for table in (now.order_lines(), now.stock()):
                touched = touched.union(table.join(changed, "meal_id", "left_semi").select("month"))
        months = [r.month for r in touched.distinct().collect()]
        again = monthly_books(*(t.where(F.col("month").isin(months)) for t in (now.order_lines(), now.stock())), now.meals())
        return self.report().where(~F.col("period").isin(months)).unionByName(again)
