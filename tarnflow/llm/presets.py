"""URL filter rules and source mixture weights for the standard corpus."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnflow.llm.mixing import MixtureLevel
from tarnflow.llm.url_filter import ALLOW, BLOCK, Rule

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# Curated sources by domain. All other sources are treated as web text.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}

MIXTURE_LEVELS = (
    MixtureLevel("domain", {"web": 0.5, "books": 0.2, "news": 0.15, "science": 0.15}),
    MixtureLevel("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.02),
    MixtureLevel("source"),
)


def source_to_domain(source: Column) -> Column:
    """Map a source to its domain, defaulting to ``web``."""
    curated = (
        F.when(source.isin(*names), domain) for domain, names in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*curated, F.lit("web"))
