"""Column expressions that label a message's sender for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sender roles carried by activities: 0 is the agent (bot), 1 is a user.
AGENT_ROLE = 0
USER_ROLE = 1

# Display icons for the two roles; any other role (2, NULL) shows an empty string.
AGENT_ICON = "\N{ROBOT FACE}"
USER_ICON = "\N{BUST IN SILHOUETTE}"


def sender_name(role: Column, agent_name: Column, user_name: Column) -> Column:
    """Agent name for role 0, the resolved user's full name for role 1, else NULL."""
    return F.when(role == AGENT_ROLE, agent_name).when(role == USER_ROLE, user_name)


def sender_icon(role: Column) -> Column:
    """Robot for role 0, person for role 1, empty string otherwise (NULL role included)."""
    return (
        F.when(role == AGENT_ROLE, F.lit(AGENT_ICON))
        .when(role == USER_ROLE, F.lit(USER_ICON))
        .otherwise(F.lit(""))
    )
