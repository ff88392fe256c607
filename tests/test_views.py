"""Published views outlive the application that published them."""

import json
import subprocess
import sys

from rinkframe.plans.jobs import Runner
from rinkframe.plans.serving import published_views
from rinkframe.sources.landed import LandedTables
from rinkframe.sources.store import TableStore, write_scratch

# Another application: it knows the store's folder alone.
READER = """
import json, sys
from pyspark.sql import SparkSession
from rinkframe.sources.store import TableStore
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
    .config("spark.sql.warehouse.dir", sys.argv[1] + "/other").getOrCreate()
)
TableStore(spark, sys.argv[1] + "/store", "dashboards")
views = [t.name for t in spark.catalog.listTables("dashboards") if t.tableType == "VIEW"]
print(json.dumps({v: [spark.table("dashboards." + v).columns, spark.table("dashboards." + v).count()] for v in views}))
"""


def test_a_second_application_reads_all_views(spark, data_root, scratch):
    runner = Runner(TableStore(spark, f"{scratch}/store", "views_test"), LandedTables.from_dir(spark, data_root))
    runner.full_refresh()
    here = {r.view_name: [r.column_names, r.row_count] for r in published_views(runner.store).collect()}
    for name, (columns, rows) in here.items():
        view = spark.table(f"views_test.{name}")
        assert (view.columns, view.count()) == (columns, rows) and rows > 0
    found = subprocess.run([sys.executable, "-c", READER, scratch], capture_output=True, text=True, check=True)
    assert json.loads(found.stdout.splitlines()[-1]) == here and len(here) == 12
    # a rebuilt table shows in its views without publishing them again
    runner.store.replace(write_scratch(runner.store.read("fact_hit").limit(3)), "fact_hit", partition_by=("season",))
    assert spark.table("views_test.v_fact_hit").count() == 3
