"""First-come, first-served resource allocation, all-or-nothing per claimant.

A claimant succeeds unless an earlier *successful* claimant holds one of the same resources, so a rejection can
unblock a later claimant, and the effect can cascade. One claimant's claims may span many tasks.
"""

from pyspark.sql import DataFrame

from tillwork.operators.sequences import resolve_steps
from tillwork.sources.scratch import materialize

_FREE, _TAKEN = range(2)


def claims_to_preconditions(claims: DataFrame) -> DataFrame:
    """Convert each claim to a precondition that requires its resource to be free and then marks it taken."""
    return claims.selectExpr(
        "claimant AS step",
        "claim AS thing",
        f"{_FREE} AS initial",
        f"{1 << _FREE} AS accepts",
        f"{_TAKEN} AS leaves",
    )


def resolve_claims(claims: DataFrame) -> DataFrame:
    """Return the granted claims, given distinct rows of ``claimant`` (bigint, lowest first) and ``claim`` (string)."""
    return resolve_steps(
        materialize(claims_to_preconditions(claims))
    ).succeeded.selectExpr("step AS claimant", "thing AS claim")
