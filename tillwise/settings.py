"""Configurable business rules and model hyperparameters."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Configuration shared by the jobs.

    Attributes:
        min_country_lines: A country with fewer valid lines than this is treated as a typo.
        churn_days: A customer whose recency exceeds this many days is labeled as churned.
        clusters: Number of customer segments.
        starts: Number of k-means initializations; the best fit is kept.
        lost_rule: Rule for choosing the cluster labeled Lost; see `name_clusters`.
        trees: Number of trees in the churn random forest.
        max_training_rows: Maximum number of training customers used to fit the forest, selected
            by seeded sampling stratified on the churn label. Trees are fully grown, so their size
            and training time increase with this limit. All customers are still scored.
        test_share: Fraction of customers held out to evaluate the forest.
        seed: Seed for all pseudo-random operations.
    """

    min_country_lines: int = 10
    churn_days: int = 90
    clusters: int = 4
    starts: int = 10
    lost_rule: str = "ranks"
    trees: int = 200
    max_training_rows: int = 2000
    test_share: float = 0.2
    seed: int = 42

    def __post_init__(self):
        for name in ("churn_days", "clusters", "starts", "trees", "max_training_rows"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.lost_rule not in ("ranks", "stale"):
            raise ValueError("lost_rule must be ranks or stale")
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie between 0 and 1")


DEFAULTS = Settings()
