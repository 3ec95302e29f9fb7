"""Built-in rules for deriving a product's category from its subcategory."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CategoryRule:
    """Assigns ``category`` to subcategories that equal one of ``names`` or contain one of ``fragments``."""

    category: str
    names: tuple[str, ...] = ()
    fragments: tuple[str, ...] = ()

    def matches(self, subcategory: Column) -> Column:
        """Return whether the rule applies. Matching is case- and whitespace-sensitive."""
        return reduce(
            or_,
            map(subcategory.contains, self.fragments),
            subcategory.isin(*self.names),
        )


# The subcategories that belong to each category.
CATEGORY_RULES = (
    CategoryRule(
        "Clothing",
        names=(
            "Gloves",
            "Shorts",
            "Socks",
            "Tights",
            "Vests",
            "Caps",
            "Jerseys",
            "Bib-Shorts",
        ),
    ),
    CategoryRule(
        "Accessories",
        names=(
            "Locks",
            "Lights",
            "Headsets",
            "Helmets",
            "Pedals",
            "Pumps",
            "Panniers",
            "Bottles and Cages",
            "Bike Racks",
            "Cleaners",
            "Bike Stands",
            "Hydration Packs",
            "Fenders",
        ),
    ),
    CategoryRule(
        "Components",
        names=(
            "Wheels",
            "Saddles",
            "Forks",
            "Derailleurs",
            "Brakes",
            "Cranksets",
            "Chains",
            "Bottom Brackets",
            "Tires and Tubes",
        ),
        fragments=("Frames",),
    ),
)


def derive_category(
    subcategory: Column, rules: Sequence[CategoryRule] = CATEGORY_RULES
) -> Column:
    """Return the category of the first matching rule, or null if none matches."""
    candidates = [F.when(rule.matches(subcategory), rule.category) for rule in rules]
    return F.coalesce(*candidates, F.lit(None).cast("string"))
