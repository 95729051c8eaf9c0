"""Chain-specific values used by the business rules: statuses, job titles and message text."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rules:
    """Configuration for validating, locking, labelling and auditing orders.

    Comparisons are case- and whitespace-sensitive, so ``Open`` and ``open `` do not match the open status.
    """

    open_status: str = "open"
    billed_status: str = "billed"
    server_titles: tuple[str, ...] = ("waiter", "administrator")
    default_discount: int = 1
    discount_infix: str = " % discount on card "
    audit_prefix: str = "Attempt to change a closed order "

    def is_open(self, status_col: str = "status") -> Column:
        """Check whether the column equals the open status. Null-safe: a null status evaluates to false."""
        return F.col(status_col).eqNullSafe(self.open_status)

    def is_billed(self, status_col: str = "status") -> Column:
        """Check whether the column equals the billed status. Null-safe: a null status evaluates to false."""
        return F.col(status_col).eqNullSafe(self.billed_status)


ENGLISH = Rules()

# The equivalent statuses, job titles and messages written by a Russian-language point-of-sale system.
RUSSIAN = Rules(
    open_status="Заказ открыт",
    billed_status="Счет выдан для оплаты",
    server_titles=("Официант", "Администратор"),
    discount_infix=" % скидка по карте ",
    audit_prefix="Попытка изменить закрытый заказ ",
)
