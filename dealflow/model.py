"""The stage model and the fixed schemas of the deal data.

`StageModel` holds the business vocabulary that the operators are parameterised by, so
the same code serves any process with ordered stages and an exit stage.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import types as T


@dataclass(frozen=True)
class StageModel:
    """Ordered stages, the exit stage, outcome buckets and fixed win probabilities."""

    # Stages a deal moves through, in business order.
    ordered: tuple[str, ...] = ("Enquiry", "Quoted", "Won", "Invoiced")
    # The stage a deal leaves the order for.
    exit_stage: str = "Lost"
    # Outcome buckets over the current stage.
    won: tuple[str, ...] = ("Won", "Invoiced")
    lost: tuple[str, ...] = ("Lost",)
    open: tuple[str, ...] = ("Enquiry", "Quoted")
    # Fixed win probability per ordered stage; any other stage weighs 0.
    probabilities: tuple[tuple[str, Decimal], ...] = (
        ("Enquiry", Decimal("0.1")),
        ("Quoted", Decimal("0.3")),
        ("Won", Decimal("0.7")),
        ("Invoiced", Decimal("1.0")),
    )
    # Moves the process allows: one step forward, one step back from Quoted or Won,
    # and to Lost from Enquiry or Quoted.
    allowed_moves: tuple[tuple[str, str], ...] = (
        ("Enquiry", "Quoted"),
        ("Quoted", "Won"),
        ("Won", "Invoiced"),
        ("Quoted", "Enquiry"),
        ("Won", "Quoted"),
        ("Enquiry", "Lost"),
        ("Quoted", "Lost"),
    )
    # A stage is a bottleneck when its median time exceeds this factor times the
    # mean of all stage medians.
    bottleneck_factor: Decimal = Decimal("1.5")
    # Event types that open, move or close a deal; others keep the stage clock running.
    boundary_events: tuple[str, ...] = ("deal_created", "stage_changed", "deal_lost")
    created_event: str = "deal_created"
    stage_changed_event: str = "stage_changed"

    @property
    def all_stages(self) -> tuple[str, ...]:
        return self.ordered + (self.exit_stage,)

    @property
    def from_stages(self) -> tuple[str, ...]:
        """Stages a deal can leave: every ordered stage but the last."""
        return self.ordered[:-1]

    @property
    def first_stage(self) -> str:
        return self.ordered[0]


DEFAULT_MODEL = StageModel()


# The fixed payload schema of one deal event; every field is nullable.
EVENT_FIELDS: tuple[str, ...] = (
    "event_id",
    "deal_id",
    "event_type",
    "owner",
    "deal_name",
    "deal_value_rm",
    "old_stage",
    "new_stage",
    "timestamp",
    "metadata",
)
METADATA_FIELDS: tuple[str, ...] = ("source", "vertical")

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
RATE = T.DecimalType(10, 2)
PROBABILITY = T.DecimalType(2, 1)

# Message envelope as a topic delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

RAW_COLUMNS: tuple[str, ...] = (
    "deal_id",
    "raw_payload",
    "topic",
    "_kafka_partition",
    "_kafka_offset",
    "_kafka_timestamp",
    "_ingested_at",
)

CLEAN_COLUMNS: tuple[str, ...] = (
    "event_id",
    "deal_id",
    "event_type",
    "owner",
    "deal_name",
    "deal_value_rm",
    "old_stage",
    "new_stage",
    "event_timestamp",
    "metadata_source",
    "metadata_vertical",
    "_kafka_partition",
    "_kafka_offset",
    "_kafka_timestamp",
    "_ingested_at",
    "_quality_flags",
)

# Ordering of a deal's events: event time (nulls first), then delivery position.
EVENT_ORDER: tuple[str, ...] = ("event_timestamp", "_kafka_partition", "_kafka_offset")

HISTORY_COLUMNS: tuple[str, ...] = (
    "deal_surrogate_key",
    "deal_id",
    "deal_owner",
    "deal_name",
    "deal_value",
    "deal_stage",
    "deal_vertical",
    "valid_from",
    "valid_to",
    "is_current",
)

TRANSITION_COLUMNS: tuple[str, ...] = (
    "deal_id",
    "deal_owner",
    "deal_name",
    "deal_value",
    "deal_vertical",
    "from_stage",
    "to_stage",
    "transitioned_at",
    "hours_in_stage",
)

SNAPSHOT_COLUMNS: tuple[str, ...] = (
    "snapshot_date",
    "deal_id",
    "deal_owner",
    "deal_name",
    "deal_value",
    "deal_stage",
    "deal_vertical",
)

QUALITY_FLAGS: tuple[str, ...] = (
    "malformed_json",
    "missing_event_id",
    "missing_deal_value",
    "missing_stage",
    "missing_timestamp",
    "stage_unchanged",
)
