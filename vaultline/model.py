"""Table definitions of the group-activity warehouse.

Loaders, checks and layout writers are generic; this module is the one place that says
which columns form keys, which are required, how long text may be and how each table is
laid out. The definitions are frozen dataclasses so they can be shared freely.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FieldSpec:
    """One positional field of a delimited line."""

    name: str
    kind: str  # "bigint", "string", "timestamp" or "boolean"
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class DelimitedSpec:
    """Positional layout of a delimited text feed."""

    fields: tuple[FieldSpec, ...]
    delimiter: str = ","
    # A text field that may itself contain the delimiter: it takes whatever lies between
    # the fields before it and the fields after it.
    free_text: str | None = None

    @property
    def header(self) -> str:
        return self.delimiter.join(f.name for f in self.fields)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child must exist as ``parent_column`` of ``parent``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Member:
    """A hub that a vault row belongs to: the hub's key, and the source column it is made from."""

    key: str
    business_key: str
    required: bool = True  # an optional member may be NULL; the row is keyed without it


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: how its rows are made, its keys, constraints and physical layout.

    ``row_key`` is made of the hub keys of all ``members``, in order: a hub has one member, a link
    two or more, and a satellite those of the hub or link it describes. ``attributes`` are the
    other columns with the source columns they come from.
    """

    name: str
    columns: tuple[str, ...]
    row_key: str
    members: tuple[Member, ...]
    attributes: tuple[tuple[str, str], ...] = ()
    primary_key: str | None = None
    not_null: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    max_lengths: tuple[tuple[str, int], ...] = ()
    partition_source: str | None = None  # timestamp column whose date partitions the table
    bucket_column: str | None = None
    sort_column: str | None = None


# The staging table: the group-membership log bound by position.
GROUP_LOG = DelimitedSpec(
    fields=(
        FieldSpec("group_id", "bigint", required=True),
        FieldSpec("user_id", "bigint"),
        FieldSpec("user_id_from", "bigint"),
        FieldSpec("event", "string", max_length=50),
        FieldSpec("datetime", "timestamp"),
    )
)
LOG_COLUMNS = tuple(GROUP_LOG.names)

# Event text that marks the creation of a group; compared exactly.
CREATE_EVENT = "create"
# Declared length of load_src in every vault table.
LOAD_SRC_LENGTH = 20

USER = Member("hk_user_id", "user_id")
GROUP = Member("hk_group_id", "group_id")

H_USERS = TableSpec(
    name="h_users",
    columns=("hk_user_id", "user_id", "load_dt", "load_src"),
    row_key="hk_user_id",
    members=(USER,),
    attributes=(("user_id", "user_id"),),
    primary_key="hk_user_id",
    not_null=("hk_user_id",),
    max_lengths=(("load_src", LOAD_SRC_LENGTH),),
    partition_source="load_dt",
    bucket_column="hk_user_id",
    sort_column="load_dt",
)
H_GROUPS = TableSpec(
    name="h_groups",
    columns=("hk_group_id", "group_id", "registration_dt", "load_dt", "load_src"),
    row_key="hk_group_id",
    members=(GROUP,),
    attributes=(("group_id", "group_id"), ("registration_dt", "datetime")),
    primary_key="hk_group_id",
    not_null=("hk_group_id",),
    max_lengths=(("load_src", LOAD_SRC_LENGTH),),
    partition_source="load_dt",
    bucket_column="hk_group_id",
    sort_column="load_dt",
)
L_USER_GROUP = TableSpec(
    name="l_user_group_activity",
    columns=("hk_l_user_group_activity", "hk_user_id", "hk_group_id", "load_dt", "load_src"),
    row_key="hk_l_user_group_activity",
    members=(USER, GROUP),
    primary_key="hk_l_user_group_activity",
    not_null=("hk_l_user_group_activity", "hk_user_id", "hk_group_id"),
    references=(
        Reference("hk_user_id", "h_users", "hk_user_id"),
        Reference("hk_group_id", "h_groups", "hk_group_id"),
    ),
    max_lengths=(("load_src", LOAD_SRC_LENGTH),),
    partition_source="load_dt",
    # Spread like the user hub, so user-side joins stay local.
    bucket_column="hk_user_id",
    sort_column="load_dt",
)
S_AUTH_HISTORY = TableSpec(
    name="s_auth_history",
    columns=("hk_l_user_group_activity", "user_id_from", "event", "event_dt", "load_dt", "load_src"),
    row_key="hk_l_user_group_activity",
    members=(USER, GROUP),
    attributes=(("user_id_from", "user_id_from"), ("event", "event"), ("event_dt", "datetime")),
    primary_key=None,
    not_null=("hk_l_user_group_activity",),
    references=(Reference("hk_l_user_group_activity", "l_user_group_activity", "hk_l_user_group_activity"),),
    max_lengths=(("load_src", LOAD_SRC_LENGTH), ("event", 100)),
    partition_source="event_dt",
    bucket_column="hk_l_user_group_activity",
    sort_column="event_dt",
)

# Tables fed by the users, groups and dialogs feeds.
AUDIT = ("load_dt", "load_src")
DIALOG = Member("hk_dialog_id", "message_id")
H_DIALOGS = TableSpec(
    name="h_dialogs",
    columns=("hk_dialog_id", "message_id", *AUDIT),
    row_key="hk_dialog_id",
    members=(DIALOG,),
    attributes=(("message_id", "message_id"),),
    primary_key="hk_dialog_id",
    not_null=("hk_dialog_id",),
    partition_source="load_dt",
    bucket_column="hk_dialog_id",
    sort_column="load_dt",
)
L_GROUP_ADMIN = TableSpec(
    name="l_group_admin",
    columns=("hk_l_group_admin", "hk_group_id", "hk_user_id", *AUDIT),
    row_key="hk_l_group_admin",
    members=(Member("hk_group_id", "id"), Member("hk_user_id", "admin_id")),
    primary_key="hk_l_group_admin",
    not_null=("hk_l_group_admin", "hk_group_id", "hk_user_id"),
    references=(Reference("hk_group_id", "h_groups", "hk_group_id"), Reference("hk_user_id", "h_users", "hk_user_id")),
    partition_source="load_dt",
    bucket_column="hk_group_id",
    sort_column="load_dt",
)
L_DIALOG = TableSpec(
    name="l_dialog",
    columns=("hk_l_dialog", "hk_dialog_id", "hk_user_from", "hk_user_to", "hk_group_id", *AUDIT),
    row_key="hk_l_dialog",
    members=(
        DIALOG,
        Member("hk_user_from", "message_from"),
        Member("hk_user_to", "message_to"),
        Member("hk_group_id", "message_group", required=False),  # private messages have no group
    ),
    primary_key="hk_l_dialog",
    not_null=("hk_l_dialog", "hk_dialog_id", "hk_user_from", "hk_user_to"),
    references=(
        Reference("hk_dialog_id", "h_dialogs", "hk_dialog_id"),
        Reference("hk_user_from", "h_users", "hk_user_id"),
        Reference("hk_user_to", "h_users", "hk_user_id"),
        Reference("hk_group_id", "h_groups", "hk_group_id"),
    ),
    partition_source="load_dt",
    bucket_column="hk_dialog_id",
    sort_column="load_dt",
)


def _profile(name: str, member: Member, parent: str, attributes: tuple[tuple[str, str], ...]) -> TableSpec:
    """A satellite of descriptive attributes of one hub."""
    return TableSpec(
        name=name,
        columns=(member.key, *(c for c, _ in attributes), *AUDIT),
        row_key=member.key,
        members=(member,),
        attributes=attributes,
        not_null=(member.key,),
        references=(Reference(member.key, parent, member.key),),
        partition_source="load_dt",
        bucket_column=member.key,
        sort_column="load_dt",
    )


S_USER_PROFILE = _profile(
    "s_user_profile",
    Member("hk_user_id", "id"),
    "h_users",
    tuple((c, c) for c in ("chat_name", "registration_dt", "country", "age")),
)
S_GROUP_PROFILE = _profile(
    "s_group_profile", Member("hk_group_id", "id"), "h_groups", (("group_name", "group_name"), ("is_private", "is_private"))
)
S_DIALOG = _profile("s_dialog", DIALOG, "h_dialogs", (("message_ts", "message_ts"), ("message", "message")))
SIDE_VAULT = (H_USERS, H_GROUPS, H_DIALOGS, L_GROUP_ADMIN, L_DIALOG, S_USER_PROFILE, S_GROUP_PROFILE, S_DIALOG)

# Load order matters: hubs before the link, the link before the satellite.
VAULT = (H_USERS, H_GROUPS, L_USER_GROUP, S_AUTH_HISTORY)
VAULT_BY_NAME = {t.name: t for t in VAULT}
SATELLITE_PAYLOAD = ("hk_l_user_group_activity", "user_id_from", "event", "event_dt")

# Spark SQL type of every column that appears in the log or the vault.
COLUMN_TYPES = {
    "group_id": "bigint",
    "user_id": "bigint",
    "user_id_from": "bigint",
    "event": "string",
    "datetime": "timestamp_ntz",
    "hk_user_id": "bigint",
    "hk_group_id": "bigint",
    "hk_l_user_group_activity": "bigint",
    "registration_dt": "timestamp_ntz",
    "event_dt": "timestamp_ntz",
    "hk_dialog_id": "bigint",
    "hk_l_group_admin": "bigint",
    "hk_l_dialog": "bigint",
    "hk_user_from": "bigint",
    "hk_user_to": "bigint",
    "message_id": "bigint",
    "message_ts": "timestamp_ntz",
    "message": "string",
    "chat_name": "string",
    "country": "string",
    "age": "bigint",
    "group_name": "string",
    "is_private": "boolean",
    "load_dt": "timestamp_ntz",
    "load_src": "string",
    "reason": "string",
}


def ddl(columns) -> str:
    """DDL schema string of the named columns, e.g. for an empty table."""
    return ", ".join(f"{c} {COLUMN_TYPES[c]}" for c in columns)
