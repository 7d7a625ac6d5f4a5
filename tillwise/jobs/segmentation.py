"""Stage 3: assign customers to named segments based on the RFM table."""

from tillwise.jobs.reports import Report, collect_as_dicts
from tillwise.models.segmentation import SegmentModel
from tillwise.operators import segments
from tillwise.plans.concurrency import run_concurrently
from tillwise.settings import DEFAULTS, Settings
from tillwise.sources.results import RFM, SEGMENTS, ResultStore

MODEL_FILE = "models/segments.json"


def run(
    store: ResultStore,
    settings: Settings = DEFAULTS,
    frozen: SegmentModel | None = None,
) -> Report:
    """Fit a segment model, or reuse `frozen`, and save the model and its segment assignments."""
    customers = store.read(RFM)
    model = frozen or SegmentModel.fit(customers, settings)
    model.save(store.spark, store.path(MODEL_FILE))
    provenance = {"frozen": frozen} if frozen else {"settings": settings}
    assignments = model.assign(customers).select(SEGMENTS.schema.names)
    overall_metrics, summary, _ = run_concurrently(
        store.spark,
        lambda: model.separation(customers).where("scope = 'all'").first(),
        lambda: collect_as_dicts(segments.summarise(assignments)),
        lambda: store.write(SEGMENTS, assignments, **provenance),
    )
    report = {
        "silhouette": overall_metrics.silhouette,
        "cluster_names": dict(enumerate(model.names)),
        "segments": summary,
    }
    return store.write_report("segmentation", report)
