"""Explicit schemas for the warehouse's feeds and tables. Schemas are never inferred from data."""

from dataclasses import dataclass

from tillhouse.storage.table import Field, Table

MONEY = "decimal(18,2)"
RATIO = "decimal(18,6)"
TIME = "timestamp_ntz"

MAX_STATE_LENGTH = 20

FILE_NAME_FIELD = Field("_file_name", max_length=260)
LOAD_TS_FIELD = Field("_load_ts", TIME, required=True)
SOURCE_LOAD_TS_FIELD = Field("_src_load_ts", TIME, required=True)


@dataclass(frozen=True)
class Feed:
    """One of the promotion service's two exports, in which every column is a string.

    `stem` is the prefix of its file and table names. `unbounded_in_stage` lists the fields whose
    length limit is enforced only in bronze, so staged data may exceed it.
    """

    name: str
    stem: str
    session_key: str
    fields: tuple[Field, ...]
    unbounded_in_stage: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stage(self) -> Table:
        """The staging table for a batch that has been read but not yet loaded into bronze."""
        return Table(f"{self.stem}_stage", self.fields)

    @property
    def raw(self) -> Table:
        """The bronze table: unmodified source values plus file name and load timestamp."""
        return Table(f"{self.stem}_raw", (*self.fields, FILE_NAME_FIELD, LOAD_TS_FIELD))

    @property
    def survivor_fields(self) -> tuple[Field, ...]:
        """The fields needed to deduplicate a raw row against later arrivals."""
        return (*self.fields, LOAD_TS_FIELD)


# Both feeds list their fields in file order, with maximum lengths in characters.
SESSIONS = Feed(
    name="sessions",
    stem="customer_sessions",
    session_key="session_id",
    fields=(
        Field("session_id", max_length=64),
        Field("created", max_length=64),
        Field("closedat", max_length=64),
        Field("cancelledat", max_length=64),
        Field("state", max_length=40),
        Field("total_usd", max_length=50),
        Field("customer_profile_fk", max_length=64),
        Field("store_integration_id", max_length=64),
        Field("number_of_cart_items", max_length=50),
        Field("channel", max_length=64),
    ),
)
EFFECTS = Feed(
    name="effects",
    stem="effects",
    session_key="session_fk",
    fields=(
        Field("effect_id", max_length=64),
        Field("session_fk", max_length=64),
        Field("customer_profile_fk", max_length=64),
        Field("created_ts", max_length=64),
        Field("effect_type", max_length=128),
        Field("name", max_length=256),
        Field("value", max_length=128),
    ),
    unbounded_in_stage=("name", "value"),
)
FEEDS = (SESSIONS, EFFECTS)
BRONZE_TABLES = (SESSIONS.raw, EFFECTS.raw)

# Silver declares a length limit only where it is stricter than the one bronze enforces.
CUSTOMER_SESSIONS = Table(
    "customer_sessions",
    (
        Field("session_id", required=True),
        Field("created_at", TIME),
        Field("state", max_length=MAX_STATE_LENGTH),
        Field("total_usd", MONEY),
        Field("number_of_cart_items", "int"),
        Field("store_integration_id"),
        Field("channel", max_length=10),
        SOURCE_LOAD_TS_FIELD,
    ),
    key=("session_id",),
)
EFFECTS_SUMMARY = Table(
    "effects_summary",
    (
        Field("session_id", required=True),
        Field("discount_amount_usd", MONEY, required=True, default="0"),
        Field("representative_effect_type"),
        SOURCE_LOAD_TS_FIELD,
    ),
    key=("session_id",),
)
SESSIONS_WITH_DISCOUNTS = Table(
    "sessions_with_discounts",
    (
        Field("session_id", required=True),
        Field("created_at", TIME),
        Field("state", max_length=MAX_STATE_LENGTH),
        Field("number_of_cart_items", "int"),
        Field("store_integration_id"),
        Field("channel", max_length=10),
        Field("total_usd", MONEY),
        Field("discount_amount_usd", MONEY),
        Field("net_revenue", MONEY),
        Field("discount_depth", RATIO),
        SOURCE_LOAD_TS_FIELD,
    ),
    key=("session_id",),
    slice_by="coalesce(year(created_at) * 100 + month(created_at), 0)",
    indexed_by="created_at",
)
SILVER_TABLES = (CUSTOMER_SESSIONS, EFFECTS_SUMMARY, SESSIONS_WITH_DISCOUNTS)

EFFECT_DETAILS = Table(
    "effect_details",
    (
        Field("effect_id", required=True),
        Field("session_id", required=True),
        Field("customer_profile_fk"),
        Field("created_at", TIME),
        Field("effect_type"),
        Field("name"),
        Field("discount_usd", MONEY, required=True),
        SOURCE_LOAD_TS_FIELD,
    ),
    key=("effect_id",),
)
