"""wardflow: Spark jobs that turn clinical notes and hospital tables into
outcome-prediction datasets, build admission/discharge pretraining pairs from
sectioned corpora, and evaluate scored predictions exactly.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function, so jobs stay one lazy plan that Catalyst optimises end to end.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
