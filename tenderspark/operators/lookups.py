"""Value mappings and keyword rules used for normalisation, stored in a single lookup table."""

from collections import defaultdict
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderspark.functions.arrays import (
    ColumnOrName,
    nested_literal,
    first_entry,
    let,
    struct_of,
)
from tenderspark.functions.text import caseless, trimmed
from tenderspark.operators.joins import (
    broadcast_if_result_small,
    broadcast_if_files_small,
    first_per_key,
    estimate_size_bytes,
    get_input_size_bytes,
)

# Small, manually maintained lookups that are used inside column expressions. All other lookups are joined.
INLINE_LISTS = (
    "contract_type",
    "currency",
    "funder",
    "header_number",
    "header_quantity",
    "header_title",
    "header_unit",
    "hijri_month",
    "magnitude",
    "method",
    "month",
    "net_wording",
    "notice_type",
    "page_label",
    "skip_caption",
)
# Inline lookups are embedded as literals up to this total size. Above it, they are joined in as the ``LISTS`` column.
LITERAL_BYTES = 1024 * 1024
LISTS = "_lists"


class Lookups:
    """Wrapper around a lookup table of ``(entry_id, lookup_name, lookup_key, lookup_value)``.

    Keys and values are trimmed, entries with a blank key or value are ignored, and matching is case-insensitive.
    If several entries match, the lowest ``entry_id`` takes precedence, so a lookup never duplicates rows.
    """

    def __init__(self, lookup_df: DataFrame):
        self.table = lookup_df
        self.all_entries = lookup_df.select(
            "entry_id",
            "lookup_name",
            trimmed("lookup_key").alias("exact_key"),
            F.lower(trimmed("lookup_key")).alias("key"),
            trimmed("lookup_value").alias("value"),
        ).filter("exact_key <> '' AND value <> ''")

    def entries(self, *lookup_names: str) -> DataFrame:
        """Return all entries of the given lookups, with their lowercase ``key``, ``exact_key`` and ``value``."""
        return self.all_entries.filter(F.col("lookup_name").isin(*lookup_names))

    def mapping(self, name: str, key: str = "key") -> DataFrame:
        """Return the ``value`` with the lowest ``entry_id`` for each ``key`` (or ``exact_key``) of one lookup."""
        return (
            self.entries(name)
            .groupBy(key)
            .agg(F.min_by("value", "entry_id").alias("value"))
        )

    def map_values(
        self, df: DataFrame, text: ColumnOrName, name: str, output: str
    ) -> DataFrame:
        """Add the ``output`` column with the lookup value for ``text``, or null if no key matches."""
        mapping_df = broadcast_if_files_small(self.mapping(name).toDF("_key", output))
        return df.join(mapping_df, caseless(text) == F.col("_key"), "left").drop("_key")

    def with_lists(self, df: DataFrame, *lookup_names: str) -> DataFrame:
        """Make the given lookups available to :meth:`inline_map` and :meth:`first_rule` expressions on ``df``."""
        if self._literals is not None:
            return df
        deduplicated_df = first_per_key(
            self.entries(*lookup_names), ["lookup_name", "key"], ["entry_id"]
        )
        entry = F.expr("struct(entry_id, struct(key, value) AS pair)")
        sorted_entries = {
            name: F.sort_array(
                F.collect_list(F.when(F.col("lookup_name") == name, entry))
            )
            for name in lookup_names
        }
        lookup_maps = {
            name: F.map_from_entries(entries["pair"])
            for name, entries in sorted_entries.items()
        }
        return df.drop(LISTS).join(
            broadcast_if_result_small(
                deduplicated_df.agg(struct_of(**lookup_maps).alias(LISTS))
            )
        )

    def inline_map(self, name: str) -> Column:
        """Return one of :data:`INLINE_LISTS` as a map column in entry order. Apply :meth:`with_lists` first."""
        if name not in INLINE_LISTS:
            raise ValueError(
                f"{name!r} is not among the lists that can be used inside an expression"
            )
        return (
            F.col(LISTS)[name]
            if self._literals is None
            else nested_literal(self._literals[name], "map<string,string>")
        )

    def first_rule(self, name: str, text: ColumnOrName) -> Column:
        """Return the value of the lookup's first rule whose key is a substring of ``text``, or null."""
        rules = F.map_entries(self.inline_map(name))
        matching_rules = let(
            F.lower(text),
            lambda lower_text: F.filter(
                rules, lambda rule: F.contains(lower_text, rule["key"])
            ),
        )
        return first_entry(matching_rules)["value"]

    @cached_property
    def _literals(self) -> dict[str, dict[str, str]] | None:
        entries_df = self.entries(*INLINE_LISTS).drop("exact_key")
        if (
            get_input_size_bytes(entries_df) > LITERAL_BYTES
            and estimate_size_bytes(entries_df) > LITERAL_BYTES
        ):
            return None
        lookup_maps = defaultdict(dict)
        for _, name, key, value in sorted(entries_df.collect()):
            lookup_maps[name].setdefault(key, value)
        return lookup_maps
