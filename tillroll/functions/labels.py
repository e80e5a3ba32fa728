"""Labels for ages, club membership and sales channels.

The customer labels are written as SQL so that named SQL datasets and DataFrame operators share one definition.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands and their exclusive upper bounds.
AGE_BANDS = {"under_18": 18, "18_24": 25, "25_34": 35, "35_44": 45}
OLDEST_AGE_BAND = "45_plus"
UNKNOWN_AGE_BAND = "unknown"

# The only club status that counts as membership. The `fn` flag indicates newsletter subscription, not membership.
MEMBER_STATUS = "ACTIVE"

# Sales channel codes used by the point-of-sale system.
ONLINE = 1
STORE = 2
CHANNEL_LABELS = {ONLINE: "online", STORE: "store"}


def age_band_sql(age_col: str = "age") -> str:
    when_clauses = " ".join(
        f"WHEN {age_col} < {limit} THEN '{band}'" for band, limit in AGE_BANDS.items()
    )
    return f"CASE WHEN {age_col} IS NULL THEN '{UNKNOWN_AGE_BAND}' {when_clauses} ELSE '{OLDEST_AGE_BAND}' END"


def age_band(age_col: str = "age") -> Column:
    """Map a cleaned age to its age band; never null."""
    return F.expr(age_band_sql(age_col))


def _is_member_sql(status_col: str) -> str:
    return f"{status_col} <=> '{MEMBER_STATUS}'"


def _is_subscribed_sql(newsletter_col: str) -> str:
    return f"{newsletter_col} <=> 1"


def is_member(status_col: str = "club_member_status") -> Column:
    return F.expr(_is_member_sql(status_col))


def is_subscribed(newsletter_col: str = "fn") -> Column:
    return F.expr(_is_subscribed_sql(newsletter_col))


def member_news_group_sql(
    status_col: str = "club_member_status", newsletter_col: str = "fn"
) -> str:
    membership = f"if({_is_member_sql(status_col)}, 'member', 'non_member')"
    subscription = (
        f"if({_is_subscribed_sql(newsletter_col)}, 'subscribed', 'unsubscribed')"
    )
    return f"concat({membership}, '/', {subscription})"


def member_news_group(
    status_col: str = "club_member_status", newsletter_col: str = "fn"
) -> Column:
    """Membership and newsletter subscription in one label, such as `member/unsubscribed`; never null."""
    return F.expr(member_news_group_sql(status_col, newsletter_col))


def channel_label(
    channel: Column | str = "channel", labels: Mapping[int, str] = CHANNEL_LABELS
) -> Column:
    """Return the label for a channel code, or null if the code is unknown."""
    label_map = F.create_map(
        *(F.lit(value) for entry in labels.items() for value in entry)
    )
    return F.try_element_at(label_map, channel)
