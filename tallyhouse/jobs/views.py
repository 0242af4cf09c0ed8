"""Make a warehouse's tables available to Spark SQL."""

from tallyhouse.jobs.history import METRIC_SCHEMAS, RUN_LOG, History
from tallyhouse.jobs.stage import read_model, read_rejects
from tallyhouse.sources.warehouse import RAW_PREFIX, Warehouse


def register_views(warehouse: Warehouse) -> list[str]:
    """Create a temporary view for each published table and return the view names.

    The views are `raw_<source>`, `<model>`, `<model>_rejects` and `audit_<table>`. They are pinned
    to the snapshots published at call time, so a series of queries sees consistent data.
    """
    history = History(warehouse)
    views = {f"audit_{RUN_LOG}": history.runs()}
    views |= {f"audit_{table}": history.read(table) for table in METRIC_SCHEMAS}
    if load := warehouse.raw.latest():
        views |= {RAW_PREFIX + name: df for name, df in load.read_all().items()}
    for model in warehouse.staged_models():
        views[model] = read_model(warehouse, model)
        views[f"{model}_rejects"] = read_rejects(warehouse, model)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
