"""End-to-end study pipeline, from the source tables to the output tables and reports."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from dryspell.operators import (
    cleaning,
    correlation,
    distribution,
    exploration,
    periods,
    sampling,
    severity,
    validation,
)
from dryspell.operators.clustering import features, groups, selection, silhouette
from dryspell.operators.clustering.features import FEATURE_SETS, WITHOUT_D0, FeatureSet
from dryspell.operators.clustering.model import DEFAULT_SEED, FitSpec, Model
from dryspell.operators.clustering.scaling import standardize_stored
from dryspell.operators.clustering.selection import (
    ELBOW_KS,
    SEEDS,
    SILHOUETTE_KS,
    build_param_grid,
)
from dryspell.operators.combining import union_tables
from dryspell.plans.loading import load_sources
from dryspell.plans.readings import read_cleaned
from dryspell.plans.tuning import ELBOW_COLUMNS
from dryspell.schema import SPLIT_YEAR
from dryspell.sources.outputs import OutputFolder, run_concurrently
from dryspell.sources.scratch import materialize

# The output number and the name of the standalone job that produces the same table.
OutputKey = tuple[int, str]


def run_study(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    files: Mapping[str, str] | None = None,
    ks: Mapping[str, int] | None = None,
    seed: int = DEFAULT_SEED,
    split_year: int = SPLIT_YEAR,
) -> DataFrame:
    """Run validation, cleaning, exploration and clustering on the five CSV files.

    ``files`` overrides input paths by table name, and ``ks`` overrides the final cluster count by
    feature set. Each run overwrites the tables in three output subfolders:

    - ``data``: the long table, typed and cleaned only once, and its quarantined records.
    - ``reports``: data quality results, which never fail the run, and supplementary tables.
    - ``results``: the fifteen numbered tables, one per chart.

    Returns the row count of each of the fifteen tables, as read back from storage.
    """
    folder = OutputFolder(spark, output_dir)
    feature_sets = _feature_sets_with_ks(ks or {})
    data, reports, results = map(folder.subfolder, ("data", "reports", "results"))
    sources = load_sources(data, csv_dir, files)
    readings = data.write("clean_readings", cleaning.clean(sources.raw))

    def write_reports() -> None:
        reports.write_all(
            {
                **sources.reports(),
                **validation.run_quality_checks(sources.raw, readings),
                **_build_trend_reports(readings, split_year),
                "correlation_by_level": correlation.correlate_by_level(readings),
                "most_and_least_affected_states": exploration.extreme_states(readings),
            }
        )

    branch_outputs = run_concurrently(
        spark,
        {
            "checks": write_reports,
            "explored": lambda: _build_and_store(
                results, _get_exploration_builders(readings, split_year)
            ),
            "clustered": lambda: _run_clustering(
                _ModelCache(readings), feature_sets, seed, reports, results
            ),
        },
    )
    result_tables = branch_outputs["explored"] | branch_outputs["clustered"]
    return union_tables(
        result_tables[output_no, name].agg(
            lit(output_no).alias("output_no"),
            lit(name).alias("query_name"),
            count("*").alias("n_rows"),
        )
        for output_no, name in sorted(result_tables)
    )


def study_with_chosen_k(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ks: Mapping[str, int] | None = None,
    seed: int = DEFAULT_SEED,
    split_year: int = SPLIT_YEAR,
) -> DataFrame:
    """Select k for each feature set and use it to compute the final cluster assignments.

    Feature sets missing from ``ks`` use the k recommended by ``choose_cluster_count``, or their
    default k if there are too few states to select one. Writes ``assignments``,
    ``cluster_profiles``, ``omitted_states``, ``seed_centres``, ``seed_assignments``,
    ``national_weekly_mean`` and the ``largest_increases`` after ``split_year`` under ``chosen_k``.
    Returns ``assignments``.
    """
    k_overrides = dict(ks or {})
    sets_to_tune = [
        fs for fs in _feature_sets_with_ks(k_overrides) if fs.name not in k_overrides
    ]
    readings = materialize(read_cleaned(spark, data_dir))
    cache = _ModelCache(readings)
    if sets_to_tune:
        k_metrics = selection.choose_k(
            cache.space, cache.fit(build_param_grid(sets_to_tune, ELBOW_KS, SEEDS))
        )
        k_overrides |= dict(
            k_metrics.filter("chosen").select("feature_set", "k").collect()
        )
    feature_sets = _feature_sets_with_ks(k_overrides)
    tables = {
        **cache.final_reports(feature_sets, seed),
        **_build_trend_reports(readings, split_year),
        "assignments": groups.memberships(
            cache.space, cache.fit(build_param_grid(feature_sets, seeds=[seed]))
        ),
    }
    return (
        OutputFolder(spark, output_dir)
        .subfolder("chosen_k")
        .write_all(tables)["assignments"]
    )


class _ModelCache:
    """Cache of state features and clustering models. Fits and scores each model at most once."""

    def __init__(self, readings: DataFrame) -> None:
        self.matrix = materialize(exploration.state_level_matrix(readings))
        self.space = standardize_stored(features.state_vectors(self.matrix))
        self._fitted: dict[FitSpec, Model] = {}
        self._scores: dict[FitSpec, float | None] = {}

    def fit(self, specs: Sequence[FitSpec]) -> list[Model]:
        """Return a model per spec, fitting uncached models in shared passes over the data."""
        uncached = [spec for spec in dict.fromkeys(specs) if spec not in self._fitted]
        self._fitted.update(zip(uncached, groups.fit_profiles(self.space, uncached)))
        return [self._fitted[spec] for spec in specs]

    def silhouettes(self, specs: Sequence[FitSpec]) -> list[float | None]:
        """Return a silhouette score per spec, computing uncached scores in a single pass."""
        if uncached := [
            spec for spec in dict.fromkeys(specs) if spec not in self._scores
        ]:
            scores = silhouette.score_models(self.space.vectors, self.fit(uncached))
            self._scores.update(zip(uncached, scores))
        return [self._scores[spec] for spec in specs]

    def scores(self, specs: Sequence[FitSpec]) -> DataFrame:
        """Return one row per model with its cost and silhouette score."""
        return selection.model_table(
            self.space, self.fit(specs), self.silhouettes(specs)
        )

    def final_reports(
        self, feature_sets: Sequence[FeatureSet], seed: int
    ) -> dict[str, DataFrame]:
        """Build reports on the final clusters and the seed stability of the model without D0."""
        final_specs = build_param_grid(feature_sets, seeds=[seed])
        seed_specs = build_param_grid(
            [fs for fs in feature_sets if fs.name == WITHOUT_D0.name], seeds=SEEDS
        )
        self.fit(final_specs + seed_specs)
        seed_models = self.fit(seed_specs)
        silhouettes = self.silhouettes(seed_specs)
        return {
            "omitted_states": features.omitted_states(self.matrix),
            "cluster_profiles": groups.build_cluster_profiles(
                self.space, self.fit(final_specs), feature_sets
            ),
            "seed_centres": selection.centres_by_seed(
                self.space, seed_models, WITHOUT_D0.levels
            ),
            "seed_assignments": selection.assignments_by_seed(
                self.space, seed_models, silhouettes
            ),
        }


def _feature_sets_with_ks(ks: Mapping[str, int]) -> list[FeatureSet]:
    if unknown := ks.keys() - {fs.name for fs in FEATURE_SETS}:
        raise ValueError(f"not among the feature sets: {', '.join(sorted(unknown))}")
    return [fs.with_k(ks.get(fs.name, fs.k)) for fs in FEATURE_SETS]


def _build_trend_reports(readings: DataFrame, split_year: int) -> dict[str, DataFrame]:
    return {
        "national_weekly_mean": exploration.weekly_mean(readings),
        "largest_increases": periods.largest_increases(readings, split_year=split_year),
    }


def _get_exploration_builders(
    readings: DataFrame, split_year: int
) -> dict[OutputKey, Callable[[], DataFrame]]:
    sample = sampling.sample_rows(readings)
    return {
        (1, "stacked_level_bands"): partial(exploration.stacked_bands, readings),
        (2, "state_ranking"): partial(exploration.state_ranking, readings),
        (3, "area_vs_population_by_level"): partial(exploration.level_means, readings),
        (5, "period_change"): partial(periods.change, readings, split_year),
        (6, "correlation_matrix"): partial(correlation.matrix, readings),
        (7, "sampled_box_stats"): partial(distribution.sample_box_stats, sample),
        (8, "severity_map_frames"): partial(severity.map_frames, readings),
        (12, "severity_year_heatmap"): partial(severity.year_heatmap, readings),
    }


def _run_clustering(
    cache: _ModelCache,
    feature_sets: Sequence[FeatureSet],
    seed: int,
    reports: OutputFolder,
    results: OutputFolder,
) -> dict[OutputKey, DataFrame]:
    """Fit and score all of the study's models in one batch, then write the reports and results."""
    space, (with_d0, without_d0) = cache.space, feature_sets
    k_specs = build_param_grid(feature_sets, SILHOUETTE_KS, [seed])
    seed_specs = build_param_grid(feature_sets, seeds=SEEDS)
    cache.fit(
        build_param_grid(feature_sets, ELBOW_KS, [seed])
        + build_param_grid(feature_sets, seeds=[seed])
        + k_specs
        + seed_specs
    )
    cache.silhouettes(k_specs + seed_specs)

    def build_elbow_curve(feature_set: FeatureSet) -> DataFrame:
        costs = selection.summarize_costs(
            space, cache.fit(build_param_grid([feature_set], ELBOW_KS, [seed]))
        )
        return costs.select(*ELBOW_COLUMNS)

    def build_cluster_states(feature_set: FeatureSet) -> DataFrame:
        return groups.label_states(
            space,
            *cache.fit(build_param_grid([feature_set], seeds=[seed])),
            feature_set,
        )

    def build_cluster_radar(feature_set: FeatureSet) -> DataFrame:
        return groups.build_radar_polygons(
            groups.build_cluster_profiles(
                space,
                cache.fit(build_param_grid([feature_set], seeds=[seed])),
                [feature_set],
            )
        )

    reports.write_all(
        {
            **cache.final_reports(feature_sets, seed),
            "silhouette_by_k": cache.scores(k_specs),
            "silhouette_by_seed": cache.scores(seed_specs),
        }
    )
    return _build_and_store(
        results,
        {
            (4, "state_level_heatmap"): partial(
                exploration.rank_by_row_total, cache.matrix
            ),
            (9, "elbow_curve"): partial(build_elbow_curve, with_d0),
            (10, "cluster_states"): partial(build_cluster_states, with_d0),
            (11, "cluster_radar"): partial(build_cluster_radar, with_d0),
            (13, "elbow_curve"): partial(build_elbow_curve, without_d0),
            (14, "cluster_radar"): partial(build_cluster_radar, without_d0),
            (15, "cluster_states_without_d0"): partial(
                build_cluster_states, without_d0
            ),
        },
    )


def _build_and_store(
    results: OutputFolder, builders: Mapping[OutputKey, Callable[[], DataFrame]]
) -> dict[OutputKey, DataFrame]:
    """Build and write the tables concurrently. Building a table may itself trigger Spark jobs."""

    def build_and_write(output_no: int, name: str) -> DataFrame:
        return results.write(f"{output_no:02d}_{name}", builders[output_no, name]())

    return run_concurrently(
        results.spark, {key: partial(build_and_write, *key) for key in builders}
    )
