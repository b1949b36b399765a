"""Air-quality, weather and clean-energy analytics for a network of stations, on Apache Spark."""

from plumeline.jobs.inputs import RunOptions, Source, Sources
from plumeline.jobs.publish import Publication, run
from plumeline.plans.enrichment import enrich
from plumeline.plans.kpis import Kpis
from plumeline.plans.selection import DateWindow
from plumeline.sources.cleaning import clean

__all__ = [
    "DateWindow",
    "Kpis",
    "Publication",
    "RunOptions",
    "Source",
    "Sources",
    "clean",
    "enrich",
    "run",
]
