"""Feature set definitions: ordered lists of click attributes and features derived from groups of clicks."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from clickmill.functions.clock import with_time_features
from clickmill.operators.group_features import Feature, with_group_features
from clickmill.operators.ordering import with_previous_value
from clickmill.operators.slicing import slice_groups
from clickmill.sources.feature_store import FeatureCache
from clickmill.sources.tables import CLICK_KEY, CODE_COLUMNS, LABEL, with_split

# Arrival order of the combined clicks: the training log, then the test log.
ARRIVAL_ORDER = ("log_no", "id")
AD_CODES = ("app", "device", "os", "channel")


@dataclass(frozen=True)
class LagFeature:
    """The value of ``column`` for the previous click in global arrival order, without any grouping."""

    column: str
    name: str


@dataclass(frozen=True)
class FeatureSet:
    """The feature columns to build for each click. A plain string selects a log column or time feature as is."""

    name: str
    parts: tuple[str | Feature | LagFeature, ...]

    @property
    def columns(self) -> list[str]:
        return [part if isinstance(part, str) else part.name for part in self.parts]

    @property
    def derived_columns(self) -> list[str]:
        return [part.name for part in self.parts if not isinstance(part, str)]

    def features(self, *names: str) -> list[Feature]:
        """Return the named group features, or all of them if no names are given."""
        features_by_name = {
            part.name: part for part in self.parts if isinstance(part, Feature)
        }
        return [features_by_name[name] for name in names or features_by_name]

    def build(self, clicks: DataFrame, cache: FeatureCache | None = None) -> DataFrame:
        """Return the key, label and feature columns of each click, reusing any features found in ``cache``."""
        clicks = with_time_features(clicks)
        n_rows = clicks.count()
        cached = [
            feature for feature in self.features() if cache and cache.holds(feature)
        ]
        missing = [feature for feature in self.features() if feature not in cached]
        result = with_group_features(clicks, _add_hour_band_key(missing), n_rows=n_rows)
        if cached:
            result = cache.attach(result, cached)
        for part in self.parts:
            if isinstance(part, LagFeature):
                slices = slice_groups(clicks, (), ARRIVAL_ORDER, n_rows)
                result = with_previous_value(
                    result, part.column, ARRIVAL_ORDER, part.name, slices
                )
        # Recompute the split and time columns here so that they can be pruned from the shuffle and sorts.
        return with_time_features(with_split(result)).select(
            *CLICK_KEY, LABEL, *self.columns
        )


def _add_hour_band_key(features: list[Feature]) -> list[Feature]:
    """Add the hour band to the keys of hourly features so that they can share a sort with per-band features.

    Each hour belongs to exactly one band, so the extra key does not change the groups.
    """
    hourly_key_sets = [
        {*feature.keys, "hour"} - {"in_test_hh"}
        for feature in features
        if "in_test_hh" in feature.keys
    ]

    def add_band_key(feature: Feature) -> Feature:
        if "in_test_hh" in feature.keys or not any(
            keys.issubset(feature.keys) for keys in hourly_key_sets
        ):
            return feature
        return replace(feature, keys=(*feature.keys, "in_test_hh"), alias=feature.name)

    return [add_band_key(feature) for feature in features]


def group_feature(
    keys: str, statistic: str, column: str | None = None, alias: str | None = None
) -> Feature:
    """Create a feature from a space-separated string of grouping keys."""
    return Feature(tuple(keys.split()), statistic, column, alias)


def click_count(alias: str, keys: str) -> Feature:
    """Create a feature that counts the clicks with a non-null channel in each group."""
    return group_feature(keys, "count", "channel", alias)


IP_APP_COUNT = click_count("ip_app_count", "ip app")
IP_APP_OS_COUNT = click_count("ip_app_os_count", "ip app os")
BASIC_COUNTS = (click_count("n_channels", "ip day hour"), IP_APP_COUNT, IP_APP_OS_COUNT)

HOUR_BAND_COUNT = click_count("nip_day_test_hh", "ip day in_test_hh")
HOURLY_OS_COUNT = click_count("nip_hh_os", "ip day hour os")
HOURLY_DEVICE_COUNT = click_count("nip_hh_dev", "ip day hour device")
HOURLY_COUNTS = (
    HOUR_BAND_COUNT,
    click_count("nip_day_hh", "ip day hour"),
    HOURLY_OS_COUNT,
    click_count("nip_hh_app", "ip day hour app"),
    HOURLY_DEVICE_COUNT,
)

RATE_GROUPINGS = (
    ("ip",),
    ("app",),
    ("device",),
    ("os",),
    ("channel",),
    ("app", "channel"),
    ("app", "os"),
    ("app", "device"),
)
CONFIDENCE_RATES = tuple(
    Feature(keys, "confrate", LABEL, "_".join((*keys, "confrate")))
    for keys in RATE_GROUPINGS
)

BEHAVIOUR_FEATURES = (
    group_feature("ip app channel", "var", "day"),
    group_feature("ip app os", "var", "hour"),
    group_feature("ip day channel", "var", "hour"),
    group_feature("ip day hour", "count", "channel"),
    group_feature("ip app", "count", "channel"),
    group_feature("ip app os", "count", "channel"),
    group_feature("ip app day hour", "count", "channel"),
    group_feature("ip app channel", "mean", "hour"),
    group_feature("app", "avgviewperdistinct", "ip"),
    group_feature("app", "count", "channel"),
    group_feature("channel", "count", "app"),
    group_feature("ip", "nextclick"),
    group_feature("ip app", "nextclick"),
    group_feature("ip channel", "nextclick"),
    group_feature("ip os", "nextclick"),
)


def click_history(name: str, keys: str) -> tuple[Feature, Feature]:
    return group_feature(keys, "cumcount", alias=f"prev_{name}"), group_feature(
        keys, "futurecount", alias=f"future_{name}"
    )


IP_HISTORY = click_history("ip_clicks", "ip")
APP_HISTORY = click_history("app_clicks", "ip app")
IDENTICAL_HISTORY = click_history("identical_clicks", "ip app device os channel")

# A visitor is one device using one app from one IP address.
VISITOR_KEYS = "ip app device os"
CLICKS_BY_IP = click_count("clicks_by_ip", "ip")
TIME_FIELDS = ("day", "hour", "minute", "second")

BASIC = FeatureSet("basic", (*CODE_COLUMNS, "hour", *BASIC_COUNTS))

APP_CHANNEL = FeatureSet(
    "app_channel", (*BASIC.parts, group_feature("app channel", "count"))
)

HOURLY = FeatureSet(
    "hourly",
    (*AD_CODES, "hour", *(replace(f, keys=("split", *f.keys)) for f in HOURLY_COUNTS)),
)

HOURLY_POOLED = FeatureSet(
    "hourly_pooled", (*CODE_COLUMNS, *TIME_FIELDS, *HOURLY_COUNTS, *BASIC_COUNTS)
)

BEHAVIOURAL = FeatureSet(
    "behavioural_full",
    (
        *CODE_COLUMNS,
        *TIME_FIELDS,
        HOUR_BAND_COUNT,
        *CONFIDENCE_RATES,
        *BEHAVIOUR_FEATURES,
        *IDENTICAL_HISTORY,
        *APP_HISTORY,
    ),
)

# The behavioural features used for training. Conversion rates are excluded because they leak each click's own label.
BEHAVIOURAL_MODEL = FeatureSet(
    "behavioural",
    (
        *("app", "channel", "device", "os", "hour", "day"),
        HOUR_BAND_COUNT,
        *BEHAVIOUR_FEATURES,
        HOURLY_OS_COUNT,
        HOURLY_DEVICE_COUNT,
    ),
)

WEEKDAY = FeatureSet(
    "weekday",
    (
        *AD_CODES,
        "hour",
        "wday",
        "in_test_hh",
        group_feature(VISITOR_KEYS, "nextclick_filled", alias="next_click"),
        group_feature("ip", "count"),
        group_feature("os device", "count"),
        group_feature("os app channel", "count"),
        group_feature("ip device", "count"),
        group_feature("app channel", "count"),
        group_feature("ip wday in_test_hh", "count"),
        group_feature("ip wday hour", "count"),
        group_feature("ip os wday hour", "count"),
        group_feature("ip app wday hour", "count"),
        group_feature("ip device wday hour", "count"),
        group_feature("ip app os", "count"),
        group_feature("wday hour app", "count"),
    ),
)

DIVERSITY = FeatureSet(
    "diversity",
    (
        *AD_CODES,
        "hour",
        "day",
        group_feature("ip", "nunique", "channel", "x0"),
        group_feature("ip device os", "cumcount", alias="x1"),
        group_feature("ip day", "nunique", "hour", "x2"),
        group_feature("ip", "nunique", "app", "x3"),
        group_feature("ip app", "nunique", "os", "x4"),
        group_feature("ip", "nunique", "device", "x5"),
        group_feature("app", "nunique", "channel", "x6"),
        group_feature("ip", "cumcount", alias="x7"),
        group_feature("ip device os", "nunique", "app", "x8"),
        group_feature(VISITOR_KEYS, "nextclick_filled", alias="nextclick"),
        LagFeature("nextclick", "nextclick_shift"),
        click_count("ip_tcount", "ip day hour"),
        IP_APP_COUNT,
        IP_APP_OS_COUNT,
        group_feature("ip day channel", "var", "hour", "ip_tchan_count"),
        group_feature("ip app os", "var", "hour", "ip_app_os_var"),
        group_feature("ip app channel", "var", "day"),
        group_feature("ip app channel", "mean", "hour"),
    ),
)

IP_CALENDAR = FeatureSet("ip_calendar", (*AD_CODES, CLICKS_BY_IP, "dow", "doy"))

# Feature sets that are safe to train on (no target leakage), keyed by name.
MODEL_FEATURE_SETS = {
    feature_set.name: feature_set
    for feature_set in (
        BASIC,
        APP_CHANNEL,
        HOURLY,
        HOURLY_POOLED,
        BEHAVIOURAL_MODEL,
        WEEKDAY,
        DIVERSITY,
        IP_CALENDAR,
    )
}
