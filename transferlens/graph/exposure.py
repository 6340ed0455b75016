"""Label exposure: the share of an address's incoming funds that comes from each label, directly or indirectly."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, monotonically_increasing_id

from transferlens.graph.address_graph import relabel_edges
from transferlens.graph.elimination import compute_absorption_probabilities
from transferlens.graph.messages import STEPS_PER_SNAPSHOT, spread_minimum
from transferlens.graph.weighted_sums import weighted_edges
from transferlens.learning.labels import get_unanimous_labels
from transferlens.operators.profiles import distinct_addresses
from transferlens.runtime.scratch import materialize, scratch_scope, write_snapshot
from transferlens.runtime.session import cached
from transferlens.scaling.joins import join_lookup

TOLERANCE = 0.015
COVERAGE = 0.995

# Iteration limit. Beyond it, state elimination solves the remaining walks faster than further iterations.
PATIENT_STEPS = 240

# Number of kinds whose probabilities are packed into one row.
KINDS_PER_ROW = 16

# Absorbing state for walks that can no longer reach any label. Labels are numbered from 1.
_NO_KIND = 0

# Scale factor applied to amounts so that their sums cannot overflow.
_HEADROOM = 2.0**-48


def label_exposure(
    transfers: DataFrame,
    labels: DataFrame,
    tolerance: float = TOLERANCE,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Compute, for every receiver and sender label, the share of received funds that traces back to that label.

    A random walk moves from receiver to sender, weighted by the amounts received, until it is absorbed at a
    labelled address. ``direct_share`` is the probability of absorption at the label in the first step, and
    ``exposure`` in any step. Iteration stops once the fraction ``coverage`` of receivers has an unabsorbed
    probability of at most ``tolerance``, or after ``PATIENT_STEPS``. The remaining receivers are solved by
    state elimination, so each receiver's exposures are underestimated by at most ``tolerance`` in total.
    """
    payments = transfers.where("amount > 0 AND fromAddress != toAddress")
    with scratch_scope() as scope:
        weight = F.sum(greatest(col("amount") * _HEADROOM, lit(1e-320))).alias("weight")
        pairs = materialize(payments.groupBy("fromAddress", "toAddress").agg(weight))
        vertices = materialize(
            distinct_addresses(pairs).withColumn("id", monotonically_increasing_id())
        )
        labelled = get_unanimous_labels(labels).selectExpr(
            "address AS fromAddress", "label"
        )
        senders = labelled.join(pairs, "fromAddress", "left_semi")
        # The result has a row per receiver and label, so a single array of all labels is small by comparison.
        label_array = senders.selectExpr("sort_array(collect_set(label)) AS labels")
        kinds = materialize(
            label_array.selectExpr("posexplode(labels)").selectExpr(
                "col AS label", "pos + 1 AS kind"
            )
        )

        totals = pairs.groupBy("toAddress").agg(F.sum("weight").alias("total"))
        sender_kinds = join_lookup(senders, kinds, ["label"])
        enriched = join_lookup(
            join_lookup(pairs, totals, ["toAddress"]),
            sender_kinds,
            ["fromAddress"],
            "left",
        )
        transitions = enriched.selectExpr(
            "fromAddress AS src", "toAddress AS dst", "weight / total AS chance", "kind"
        )
        edges = materialize(relabel_edges(transitions, vertices))
        shares = _solve_absorption(
            _add_dead_end_absorption(edges, vertices),
            kinds.count() + 1,
            tolerance,
            coverage,
        )

        receivers = vertices.join(edges.selectExpr("dst AS id"), "id", "left_semi")
        grid = join_lookup(
            receivers,
            kinds.selectExpr("collect_list(struct(label, kind)) AS kinds"),
            [],
        )
        result = grid.selectExpr("address", "id", "inline(kinds)").join(
            shares, ["id", "kind"], "left"
        )
        return scope.keep(
            write_snapshot(
                result.select("address", "label", "direct_share", "exposure").fillna(
                    0.0
                )
            )
        ).rows


def _add_dead_end_absorption(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Mark unlabelled senders that are unreachable from any labelled address as absorbing, with ``_NO_KIND``."""
    exposed = (
        edges.where("kind IS NOT NULL").selectExpr("dst AS id", "0 AS value").distinct()
    )
    reached = spread_minimum(
        edges.where("kind IS NULL").select("src", "dst"), exposed, ids=vertices
    )
    flagged_edges = join_lookup(edges, reached.toDF("src", "reached"), ["src"], "left")
    kind = f"coalesce(kind, if(reached IS NULL, {_NO_KIND}, NULL)) AS kind"
    return materialize(flagged_edges.selectExpr("src", "dst", "chance", kind))


def _solve_absorption(
    edges: DataFrame, kind_count: int, tolerance: float, coverage: float
) -> DataFrame:
    """Compute absorption probabilities per receiver ``id`` and ``kind``. All walks end, so the sum tends to 1."""
    absorbing_edges = edges.where("kind IS NOT NULL").withColumnRenamed("dst", "id")
    direct = materialize(
        absorbing_edges.groupBy("id", "kind").agg(F.sum("chance").alias("first"))
    )
    state = _iterate_absorption(edges, direct, kind_count, tolerance, coverage)
    converged = (
        state.groupBy("id")
        .agg(expr("1 - sum(ended) AS going"))
        .where(col("going") <= tolerance)
    )
    return (
        _solve_unconverged(edges, state, materialize(converged))
        .join(direct, ["id", "kind"], "left")
        .selectExpr("id", "kind", "first AS direct_share", "ended AS exposure")
    )


def _iterate_absorption(
    edges: DataFrame,
    direct: DataFrame,
    kind_count: int,
    tolerance: float,
    coverage: float,
) -> DataFrame:
    """Iteratively approximate the absorption probability (``ended``) per receiver ``id`` and ``kind``.

    It is the ``direct`` probability plus the weighted values of the unlabelled senders from the previous step.
    Only these intermediaries need updating in every step; the other receivers are included in the last one.
    """
    vector_cols = [f"kind_{index}" for index in range(min(kind_count, KINDS_PER_ROW))]
    group_cols = ["first_kind"] if kind_count > KINDS_PER_ROW else []
    pivot_exprs = (
        f"sum(if(kind % {KINDS_PER_ROW} = {index}, first, 0D)) AS {name}"
        for index, name in enumerate(vector_cols)
    )
    receivers = write_snapshot(edges.selectExpr("dst AS id").distinct())
    block_starts = f"explode(sequence(0, {kind_count - 1}, {KINDS_PER_ROW})) AS kind"
    padded = direct.unionByName(
        receivers.rows.selectExpr("id", block_starts, "0D AS first")
    )
    with_blocks = padded.withColumn(
        "first_kind", expr(f"kind - kind % {KINDS_PER_ROW}")
    )
    direct_vectors = materialize(
        with_blocks.groupBy("id", *group_cols).agg(*map(expr, pivot_exprs))
    )

    def sum_components(vectors: DataFrame) -> DataFrame:
        return vectors.selectExpr("id", f"{' + '.join(vector_cols)} AS ended")

    def filter_nonzero(vectors: DataFrame) -> DataFrame:
        return vectors.where(f"{' + '.join(vector_cols)} != 0")

    min_converged = coverage * receivers.row_count
    transitions = edges.where("kind IS NULL").selectExpr(
        "src", "dst", "chance AS weight"
    )
    intermediaries = materialize(
        transitions.selectExpr("src AS id", "true AS passed_on").distinct()
    )
    intermediary_vectors = materialize(
        direct_vectors.join(intermediaries, "id", "left_semi")
    )
    flagged_edges = join_lookup(
        transitions, intermediaries.withColumnRenamed("id", "dst"), ["dst"], "left"
    )
    with weighted_edges(flagged_edges, kind_count) as graph, cached(
        graph.place(intermediary_vectors)
    ) as base:
        intermediary_graph, state, snapshot = graph.where("passed_on"), None, None
        for steps_taken in itertools.count(STEPS_PER_SNAPSHOT, STEPS_PER_SNAPSHOT):
            with scratch_scope() as scope:
                for _ in range(STEPS_PER_SNAPSHOT):
                    state = filter_nonzero(
                        base
                        if state is None
                        else intermediary_graph.add_sent(base, state, group_cols)
                    )
                snapshot = scope.keep(write_snapshot(state, replacing=[snapshot]))
                absorbed = graph.add_sent(
                    sum_components(direct_vectors), sum_components(snapshot.rows)
                )
                if (
                    steps_taken >= PATIENT_STEPS
                    or absorbed.where(1 - col("ended") <= tolerance).count()
                    >= min_converged
                ):
                    break
            state = graph.place(snapshot.rows)
        final_vectors = graph.add_sent(
            graph.place(direct_vectors), snapshot.rows, group_cols
        )
        exploded = final_vectors.selectExpr(
            "id",
            *group_cols,
            f"posexplode(array({', '.join(vector_cols)})) AS (place, ended)",
        )
        kind = " + ".join([*group_cols, "place"])
        return materialize(
            exploded.where("ended != 0").selectExpr("id", f"{kind} AS kind", "ended")
        )


def _solve_unconverged(
    edges: DataFrame, state: DataFrame, converged: DataFrame
) -> DataFrame:
    """Keep the probabilities in ``state`` for ``converged`` receivers and solve the rest by state elimination.

    A walk that reaches a converged receiver takes on its absorption probabilities. The residual (``going``)
    is assigned to no label, so the error of the other receivers is bounded by that of the converged ones.
    """
    solved = state.join(converged, "id", "left_semi").select("id", "kind", "ended")
    residuals = converged.where("going > 0").selectExpr(
        "id", f"{_NO_KIND} AS kind", "going AS ended"
    )
    outcomes = solved.unionByName(residuals).withColumnRenamed("id", "src")
    flagged_edges = join_lookup(
        edges.withColumnRenamed("dst", "id"), converged, ["id"], "left"
    )
    unconverged_edges = materialize(flagged_edges.where("going IS NULL").drop("going"))
    indirect = join_lookup(
        unconverged_edges.where("kind IS NULL").drop("kind"), outcomes, ["src"], "left"
    ).selectExpr(
        "id",
        "if(kind IS NULL, src, NULL) AS to",
        "kind",
        "chance * coalesce(ended, 1D) AS chance",
    )
    transitions = indirect.unionByName(
        unconverged_edges.where("kind IS NOT NULL").drop("src"),
        allowMissingColumns=True,
    )
    return solved.unionByName(
        compute_absorption_probabilities(transitions).withColumnRenamed(
            "chance", "ended"
        )
    )
