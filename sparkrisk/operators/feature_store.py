"""Feature definitions, with point-in-time historical retrieval and online serving."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, to_date, when

from sparkrisk.frames import get_time_bounds
from sparkrisk.operators.as_of import as_of_join
from sparkrisk.operators.joins import lookup_join
from sparkrisk.operators.rows import deduplicate_by_max
from sparkrisk.session import to_utc

REQUEST_TIME = "event_timestamp"


@dataclass(frozen=True)
class Entity:
    """A domain object that features describe, identified by its join keys."""

    name: str
    join_keys: tuple[str, ...]


@dataclass(frozen=True, eq=False)
class FeatureSource:
    """A table of timestamped feature records. Ties on ``event_time`` are resolved by the highest ``tie_breakers``.

    ``newest_only`` indicates that the source has only one record per entity, as in an online table.
    """

    rows: DataFrame
    event_time: str
    tie_breakers: tuple[str, ...] = ()
    newest_only: bool = False

    @property
    def recency(self) -> list[str]:
        return [self.event_time, *self.tie_breakers]

    def facts_about(self, entity: Entity) -> DataFrame:
        """Return the records with non-null join keys and event time."""
        return self.rows.dropna(subset=[*entity.join_keys, self.event_time])

    def newest(self, entity: Entity) -> DataFrame:
        """Return the latest record for each entity. Supports streaming DataFrames."""
        valid_df = self.facts_about(entity)
        return (
            valid_df
            if self.newest_only
            else deduplicate_by_max(valid_df, entity.join_keys, self.recency)
        )


@dataclass(frozen=True, eq=False)
class FeatureView:
    """Typed ``fields`` of a source, with a TTL of ``lifetime`` from their event time (None means no expiry).

    A view also exposes the source's event time as a feature, under its original column name.
    """

    name: str
    entity: Entity
    source: FeatureSource
    fields: Mapping[str, str]
    lifetime: timedelta | None

    def __post_init__(self):
        _validate_columns(
            self.name,
            self.source.rows,
            self.offered,
            [*self.entity.join_keys, *self.source.tie_breakers],
        )

    @property
    def offered(self) -> dict[str, str]:
        return {self.source.event_time: "timestamp", **self.fields}

    def is_fresh(self, event_time: Column, as_of: Column) -> Column:
        """Check whether a record from ``event_time`` is within its TTL at ``as_of``. Both bounds are inclusive."""
        return (
            event_time <= as_of
            if self.lifetime is None
            else event_time.between(as_of - self.lifetime, as_of)
        )

    def current(self, now: datetime) -> DataFrame:
        """Return the latest unexpired record for each entity. A naive ``now`` is treated as UTC."""
        source = self.source
        fresh_df = source.rows.where(
            self.is_fresh(col(source.event_time), lit(to_utc(now)))
        )
        required_cols = dict.fromkeys(
            [*self.entity.join_keys, *source.recency, *self.fields]
        )
        return replace(source, rows=fresh_df.select(*required_cols)).newest(self.entity)


@dataclass(frozen=True, eq=False)
class RequestInput:
    """Typed columns that are only available at request time."""

    name: str
    fields: Mapping[str, str]


@dataclass(frozen=True, eq=False)
class OnDemandView:
    """Features computed at retrieval time from stored features and request inputs.

    ``transform`` takes the input columns, keyed by field name, and returns a column for each of the view's
    ``fields``. It cannot add or drop rows. Wrap pandas code in a ``pandas_udf``.
    """

    name: str
    inputs: Sequence[FeatureView | RequestInput]
    fields: Mapping[str, str]
    transform: Callable[[Mapping[str, Column]], Mapping[str, Column]]

    @property
    def offered(self) -> Mapping[str, str]:
        return self.fields


@dataclass(frozen=True)
class FeatureService:
    """The features of one model version, as ``view:feature`` references, optionally keyed by output column."""

    name: str
    features: tuple[str, ...] | Mapping[str, str]


View = FeatureView | OnDemandView


class FeatureStore:
    """Retrieves features by ``view:feature`` reference.

    Pass a list to name output columns after the features, or a mapping from column name to reference to alias them.
    """

    def __init__(self, views: Sequence[View]):
        self.views = {view.name: view for view in views}

    @property
    def stored_views(self) -> list[FeatureView]:
        return [view for view in self.views.values() if isinstance(view, FeatureView)]

    def historical(
        self, entity_df: DataFrame, features: Sequence[str] | Mapping[str, str]
    ) -> DataFrame:
        """Add feature values as of each row's ``event_timestamp``. Missing or expired values are null."""
        resolved_features = self._resolve(features, entity_df)
        views = _get_required_feature_views(resolved_features)
        joined_df, matches = _point_in_time_join(entity_df, views)
        as_of = col(REQUEST_TIME)
        view_structs = {
            view: when(view.is_fresh(match[view.source.event_time], as_of), match)
            for view, match in matches.items()
        }
        return joined_df.select(
            *entity_df.columns, *_build_feature_columns(resolved_features, view_structs)
        )

    def serve(
        self, service: FeatureService, request_df: DataFrame, now: datetime
    ) -> DataFrame:
        """Add the service's feature values as of ``now``."""
        resolved_features = self._resolve(service.features, request_df)
        joined_df, view_structs = request_df, {}
        for i, view in enumerate(_get_required_feature_views(resolved_features)):
            keys = view.entity.join_keys
            column = f"_current_{i}"
            joined_df = lookup_join(
                joined_df,
                view.current(now).select(*keys, struct(*view.offered).alias(column)),
                keys,
            )
            view_structs[view] = col(column)
        return joined_df.select(
            *request_df.columns,
            *_build_feature_columns(resolved_features, view_structs),
        )

    def coverage(self, entity_df: DataFrame) -> DataFrame:
        """Count fresh, expired and unmatched lookups per stored view and request date."""
        keys = dict.fromkeys(
            key for view in self.stored_views for key in view.entity.join_keys
        )
        joined_df, matches = _point_in_time_join(
            entity_df.select(*keys, REQUEST_TIME), self.stored_views, times_only=True
        )
        freshness_structs = [
            struct(
                lit(view.name).alias("view_name"),
                view.is_fresh(match[view.source.event_time], col(REQUEST_TIME)).alias(
                    "fresh"
                ),
            )
            for view, match in matches.items()
        ]
        return (
            joined_df.select(
                to_date(REQUEST_TIME).alias("request_date"),
                inline(array(*freshness_structs)),
            )
            .groupBy("view_name", "request_date")
            .agg(
                expr("count(1) AS n_lookups"),
                expr("count_if(fresh) AS n_fresh"),
                expr("count_if(NOT fresh) AS n_expired"),
                expr("count_if(fresh IS NULL) AS n_unknown"),
            )
        )

    def _resolve(
        self, features: Sequence[str] | Mapping[str, str], df: DataFrame
    ) -> dict[str, tuple[View, str]]:
        """Validate a request and map each output column to its view and field."""
        aliased_refs = (
            features.items()
            if isinstance(features, Mapping)
            else [(f.partition(":")[2], f) for f in features]
        )
        resolved_features = {}
        for column, feature_ref in aliased_refs:
            view_name, _, field = feature_ref.partition(":")
            view = self.views.get(view_name)
            if view is None or field not in view.offered:
                raise ValueError(f"Unknown feature {feature_ref!r}")
            if column in resolved_features or column in df.columns:
                raise ValueError(
                    f"There would be two columns named {column!r}; rename {feature_ref!r} with a mapping"
                )
            for dependency in view.inputs if isinstance(view, OnDemandView) else [view]:
                if isinstance(dependency, RequestInput):
                    _validate_columns(dependency.name, df, dependency.fields)
                else:
                    _validate_columns(
                        dependency.name, df, {}, dependency.entity.join_keys
                    )
            resolved_features[column] = view, field
        return resolved_features


def _validate_columns(
    required_by: str,
    df: DataFrame,
    expected_types: Mapping[str, str],
    required_cols: Sequence[str] = (),
) -> None:
    actual_types = dict(df.dtypes)
    if missing := [
        name for name in (*expected_types, *required_cols) if name not in actual_types
    ]:
        raise ValueError(f"{required_by} needs the columns {missing}")
    for name, expected_type in expected_types.items():
        if actual_types[name] != expected_type:
            raise TypeError(
                f"{required_by} declares {name} as {expected_type}, but it is {actual_types[name]}"
            )


def _get_required_feature_views(
    resolved_features: Mapping[str, tuple[View, str]],
) -> list[FeatureView]:
    inputs = [
        view.inputs if isinstance(view, OnDemandView) else [view]
        for view, _ in resolved_features.values()
    ]
    return list(
        dict.fromkeys(
            view for views in inputs for view in views if isinstance(view, FeatureView)
        )
    )


def _point_in_time_join(
    entity_df: DataFrame, views: Sequence[FeatureView], times_only: bool = False
) -> tuple[DataFrame, dict[FeatureView, Column]]:
    """Join each view's latest record as of the request time. Views with the same source and entity share a join.

    With ``times_only``, fetch only the record's event time, regardless of TTL.
    """
    _validate_columns("A point-in-time lookup", entity_df, {REQUEST_TIME: "timestamp"})
    joined_df, matches = entity_df, {}
    for i, (source, entity) in enumerate(
        dict.fromkeys((view.source, view.entity) for view in views)
    ):
        view_group = [
            view for view in views if (view.source, view.entity) == (source, entity)
        ]
        if times_only:
            history_df = source.rows.select(*entity.join_keys, source.event_time)
            order_by = [source.event_time]
        else:
            history_df = _filter_source_by_time_range(
                view_group, *get_time_bounds(entity_df, REQUEST_TIME)
            )
            order_by = source.recency
        joined_df = as_of_join(
            joined_df,
            history_df,
            entity.join_keys,
            REQUEST_TIME,
            order_by,
            f"_match_{i}",
        )
        matches.update({view: col(f"_match_{i}") for view in view_group})
    return joined_df, matches


def _filter_source_by_time_range(
    views: Sequence[FeatureView], start_time: Column, end_time: Column
) -> DataFrame:
    """Filter the views' shared source to records valid at any point in the range, so scans can skip the rest."""
    source = views[0].source
    ttls = [view.lifetime for view in views]
    filtered_df = source.rows.where(col(source.event_time) <= end_time)
    if None not in ttls:
        filtered_df = filtered_df.where(
            col(source.event_time) >= start_time - max(ttls)
        )
    fields = [name for view in views for name in view.fields]
    return filtered_df.select(
        *dict.fromkeys([*views[0].entity.join_keys, *source.recency, *fields])
    )


def _build_feature_columns(
    resolved_features: Mapping[str, tuple[View, str]],
    view_structs: Mapping[FeatureView, Column],
) -> list[Column]:
    def compute_on_demand(view: OnDemandView, field: str) -> Column:
        inputs = {
            name: (
                view_structs[dependency][name]
                if isinstance(dependency, FeatureView)
                else col(name)
            )
            for dependency in view.inputs
            for name in dependency.fields
        }
        return view.transform(inputs)[field].cast(view.fields[field])

    return [
        (
            view_structs[view][field]
            if isinstance(view, FeatureView)
            else compute_on_demand(view, field)
        ).alias(column)
        for column, (view, field) in resolved_features.items()
    ]
