"""Tables and views declared as functions.

Each model is named after its function, whose parameter names identify its upstream models or sources.
"""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from farebox.names import quote_qualified_name, quote_string_literal
from farebox.parallel import run_in_parallel
from farebox.sinks.catalog import create_schema, create_view, save_table
from farebox.sinks.versioned import VersionedTable
from farebox.sources.catalog import get_schema_location

log = logging.getLogger(__name__)

RUN_ID_PROPERTY = "farebox.run_id"

# Incrementally updates a table from a model's output, or fully refreshes it if the third argument is true.
RefreshStrategy = Callable[[VersionedTable, DataFrame, bool], object]


@dataclass(frozen=True)
class Model:
    """A table or view definition, created with the ``table``, ``incremental`` or ``view`` decorator."""

    define: Callable[..., DataFrame | str]
    is_view: bool
    refresh: RefreshStrategy | None = None

    @property
    def name(self) -> str:
        return self.define.__name__

    @property
    def reads(self) -> list[str]:
        return list(inspect.signature(self.define).parameters)


def table(define: Callable[..., DataFrame]) -> Model:
    """Declare a table model from a function that takes input DataFrames and returns a DataFrame."""
    return Model(define, is_view=False)


def incremental(
    refresh: RefreshStrategy,
) -> Callable[[Callable[..., DataFrame]], Model]:
    """Declare an incremental model, materialized as a versioned table under the model's name."""
    return lambda define: Model(define, is_view=False, refresh=refresh)


def get_versioned_table(spark: SparkSession, schema: str, name: str) -> VersionedTable:
    """Return the versioned table backing an incremental model."""
    return VersionedTable(
        spark,
        f"{get_schema_location(spark, schema)}/{name}.versions",
        f"{schema}.{name}",
    )


def view(define: Callable[..., str]) -> Model:
    """Declare a persistent view from a function that takes input table names and returns SQL."""
    return Model(define, is_view=True)


def build_models(
    spark: SparkSession,
    models: Iterable[Model],
    schema: str,
    sources: Mapping[str, str | DataFrame],
    run_id: str | None = None,
    full_refresh: bool = False,
) -> list[str]:
    """Build the models in ``schema`` in dependency order and return the names of the tables written.

    ``sources`` provides the non-model inputs as table names or DataFrames. Each completed table is tagged with
    ``run_id``, so restarting an interrupted run with the same ID resumes from the failed model.
    Without an ID no table is reused. With ``full_refresh``, even incremental tables are rebuilt from scratch.
    """
    models_by_name = {model.name: model for model in models}
    inputs = {**sources, **{name: f"{schema}.{name}" for name in models_by_name}}
    if unknown_deps := sorted(
        {name for model in models_by_name.values() for name in model.reads}
        - inputs.keys()
    ):
        raise ValueError(f"neither a model nor a source: {', '.join(unknown_deps)}")
    create_schema(spark, schema)
    if full_refresh:
        for name, model in models_by_name.items():
            if _get_run_id(spark, quote_qualified_name(inputs[name])):
                _set_run_id(spark, model, quote_qualified_name(inputs[name]), None)
    changed_models: list[str] = []

    def build_model(name: str) -> bool:
        model = models_by_name[name]
        target = quote_qualified_name(inputs[name])
        is_stale = any(dep in changed_models for dep in model.reads)
        if model.is_view:
            create_view(
                spark,
                inputs[name],
                model.define(
                    *[quote_qualified_name(inputs[dep]) for dep in model.reads]
                ),
            )
            return is_stale
        if run_id and not is_stale and _get_run_id(spark, target) == run_id:
            log.info("reusing %s", inputs[name])
            return False
        df = model.define(*[_resolve_source(spark, inputs[dep]) for dep in model.reads])
        if model.refresh:
            model.refresh(get_versioned_table(spark, schema, name), df, full_refresh)
        else:
            save_table(df, inputs[name])
        _set_run_id(spark, model, target, run_id)
        log.info("built %s", inputs[name])
        return True

    sorter = TopologicalSorter(
        {
            name: models_by_name.keys() & set(model.reads)
            for name, model in models_by_name.items()
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        changed_models += [
            name
            for name, rebuilt in zip(ready, run_in_parallel(spark, build_model, ready))
            if rebuilt
        ]
        sorter.done(*ready)
    return [name for name in changed_models if not models_by_name[name].is_view]


def _resolve_source(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    return (
        spark.table(quote_qualified_name(source)) if isinstance(source, str) else source
    )


def _get_run_id(spark: SparkSession, target: str) -> str | None:
    if not spark.catalog.tableExists(target):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {target}").collect()).get(
        RUN_ID_PROPERTY
    )


def _set_run_id(
    spark: SparkSession, model: Model, target: str, run_id: str | None
) -> None:
    object_type = "VIEW" if model.refresh else "TABLE"
    spark.sql(
        f"ALTER {object_type} {target} SET TBLPROPERTIES ('{RUN_ID_PROPERTY}' = {quote_string_literal(run_id or '')})"
    )
