"""Product category groups for the jewellery catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetwork.functions.text import trim_unicode

# Home-page breadcrumb labels of the localized shops, meaning "no category".
HOME_LABELS = (
    "home", "startseite", "acasă", "hem", "accueil", "inicio", "hjem", "etusivu", "startpagina",
)

# The allowed group names, in the order the rules below try them.
CATEGORY_GROUPS = ("Rings", "Necklaces", "Earrings", "Bracelets", "Sets", "Other", "Unknown")


def category_group(c: Column) -> Column:
    """Map a crawled category (or product name) to one of seven groups.

    The value is trimmed and lower-cased; the first matching rule wins:
    NULL or a home-page label -> Unknown; 'earring' -> Earrings; 'ring' ->
    Rings; 'necklace' or 'pendant' -> Necklaces; 'bracelet' or 'bangle' ->
    Bracelets; the word 'set' -> Sets; anything else -> Other.
    """
    v = F.lower(trim_unicode(c))
    return (
        F.when(v.isNull() | v.isin(*HOME_LABELS), "Unknown")
        .when(v.contains("earring"), "Earrings")
        .when(v.contains("ring"), "Rings")
        .when(v.rlike("necklace|pendant"), "Necklaces")
        .when(v.rlike("bracelet|bangle"), "Bracelets")
        .when(v.rlike(r"\bset\b"), "Sets")
        .otherwise("Other")
    )
