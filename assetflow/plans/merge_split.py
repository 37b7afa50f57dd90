"""Merge and split of storage assets, with child-to-parent lineage.

A request names parents (``parent_ids``) and carries its children as a JSON array of
storage documents. Requests are judged in order, each seeing the live warehouse plus the
children of requests accepted before it, and a request is all-or-nothing.

Rules 1-6 and the record-local document rules only look at the request itself. What a
request sees of earlier requests is decided by rounds over the names they claim:

* a candidate request *checks* the names its children would collide with (in the first
  child's organization for the request rule, in each child's own organization for the
  document rule) and *produces* the names of its children;
* in a round, an undecided request is rejected when an earlier accepted request produces
  one of its checked names, and accepted when no earlier undecided request does;
* a request that waits for one undecided request only gets the opposite of its verdict, so
  a chain of such requests is decided in the same round, in steps that double their reach.

The earliest undecided request is always decided, so the rounds end; requests without
competing claims are all decided in the first round. More rounds are needed only where
requests wait for several others that are themselves undecided. Each round is a few grouped
aggregates over the claims (one row per child) and the state is checkpointed between
rounds. Messages are worked out last, against the final set of accepted requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.functions.columns import run_time
from assetflow.functions.jsonfn import json_array_documents, json_array_length
from assetflow.functions.storage_doc import MSG_ALREADY_PRESENT, local_failure, with_typed_fields
from assetflow.operators.ids import max_key, with_positions
from assetflow.plans.ingest import fan_out, live_keys, write_outputs
from assetflow.plans.requests import allow_duplicate_keys, child_field, repeated_values
from assetflow.session import checkpoint_dir, materialize, new_output_dir, spread
from assetflow.sources.tables import read_table

OUTCOME_COLUMNS = ["request_id", "status", "description", "identifier", "child_error", "entity_ids"]
KEY = ["organization_id", "identifier"]
MSG_DUPLICATE = "Duplicate identifier(s) in input"
MSG_PRESENT = "Identifier(s) already present in warehouse"

UNDECIDED, ACCEPTED, REJECTED = "U", "A", "X"


def shape_message(action: Column, parents: Column, n_children: Column) -> Column:
    """First failing request rule among 1-5 (action, parents, children, counts), else NULL."""
    a = F.coalesce(action, F.lit(""))
    n_parents = F.coalesce(F.array_size(parents), F.lit(0))
    return (
        F.when(~a.isin("merge", "split"), F.concat(a, F.lit(" not allowed")))
        .when(n_parents == 0, F.concat(F.lit("No parent(s) provided for "), a))
        .when(F.coalesce(n_children, F.lit(0)) == 0, F.concat(F.lit("No child(ren) information provided for "), a))
        .when((a == "merge") & (n_parents == 1), F.lit("More than 1 parents required for merge"))
        .when((a == "split") & (n_children == 1), F.lit("More than 1 children required for split"))
    )


def judge_shape(requests: DataFrame, order: list[str]) -> DataFrame:
    """Request-level verdicts: rules 1-5 and the repeated child names of rule 6."""
    # Parse the child array once per request; later expressions read the parsed columns.
    parsed = requests.select(
        "*",
        json_array_documents("child_array").alias("_elems"),
        json_array_length("child_array").alias("_n_children"),
    ).select("*", F.transform("_elems", lambda child: child_field(child, "identifier")).alias("_names"))
    dups = repeated_values(F.col("_names"))
    msg = shape_message(F.col("storage_action"), F.col("parent_ids"), F.col("_n_children"))
    first = F.try_element_at(F.col("_elems"), F.lit(1))
    texts = F.transform("_elems", lambda child: F.struct(
        F.to_json(child["plain"]).alias("text"), F.to_json(child["written"]).alias("written")
    ))
    return parsed.select(
        "request_id",
        F.struct(*[F.col(c) for c in order]).alias("_ord"),
        F.coalesce(F.col("storage_action"), F.lit("")).alias("_action"),
        "parent_ids",
        texts.alias("_children"),
        F.coalesce(F.col("excluded_name"), F.lit("")).alias("_excluded"),
        msg.alias("_shape"),
        F.when(F.size(dups) > 0, F.array_join(dups, ",")).alias("_dups"),
        child_field(first, "organization_id").alias("_first_org"),
    )


def explode_children(judged: DataFrame) -> DataFrame:
    """One typed row per child of the requests passing rules 1-6, with local rule messages."""
    open_requests = judged.where(F.col("_shape").isNull() & F.col("_dups").isNull())
    keep = ["request_id", "_ord", "_excluded", "_first_org"]
    children = open_requests.select(*keep, F.posexplode("_children").alias("pos", "_child"))
    # The texts were written from parsed values, so the first character tells an object.
    text = F.col("_child.text")
    is_object = F.coalesce(F.startswith(text, F.lit("{")), F.lit(False))
    typed = with_typed_fields(children, text, [*keep, "pos"], F.col("_child.written"), is_object)
    c = {name: F.col(name) for name in typed.columns}
    before, after = local_failure(c)
    return typed.select("*", before.alias("_pre"), after.alias("_post"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _claims_before(open_checks: DataFrame, claims: DataFrame) -> DataFrame:
    """What earlier requests claim of the names that each request checks.

    ``blocked``: an accepted one produces such a name; ``waiting``: an undecided one does;
    ``to``: that one's id, if there is no other.
    """
    undecided = F.when(F.col("st") == UNDECIDED, F.col("_by"))
    per_name = claims.groupBy(*KEY).agg(
        F.min(F.when(F.col("st") == ACCEPTED, F.col("_by"))).alias("_accepted"), F.min(undecided).alias("_first")
    )
    second = claims.join(per_name, KEY).where(undecided > F.col("_first")).groupBy(*KEY).agg(F.min("_by").alias("_second"))
    me = F.struct("_ord", "request_id")
    any_before = lambda c: F.max(F.coalesce(F.col(c) < me, F.lit(False)))
    first = F.when(F.col("_first") < me, F.col("_first.request_id"))
    seen = open_checks.join(per_name, KEY).join(second, KEY, "left").groupBy("request_id").agg(
        any_before("_accepted").alias("blocked"), any_before("_first").alias("waiting"),
        any_before("_second").alias("several"), F.min(first).alias("_least"), F.max(first).alias("_most"),
    )
    single = ~F.col("several") & (F.col("_least") == F.col("_most"))
    return seen.select("request_id", "blocked", "waiting", F.when(single, F.col("_least")).alias("to"))


def _follow(verdicts: DataFrame) -> list[DataFrame]:
    """Decide requests that wait for one other only, along chains of any length.

    Such a request is accepted exactly if the one it waits for (``to``) is not. In each
    step a request skips to what that one waits for, and ``same`` tells whether both share
    a verdict, so steps double their reach. A chain that ends at a request waiting for
    several others stays undecided for now.
    """
    known = [verdicts.where("to is null")]
    going = verdicts.where("to is not null")
    opposite = F.when(F.col("to_st") == ACCEPTED, REJECTED).otherwise(ACCEPTED)
    while not going.isEmpty():
        target = _union([*known, going]).select(
            F.col("request_id").alias("to"), F.col("st").alias("to_st"), F.col("to").alias("further"), F.col("same").alias("to_same")
        )
        st = F.when(F.col("to_st") == UNDECIDED, UNDECIDED).when(F.col("same"), F.col("to_st")).otherwise(opposite)
        moved = materialize(going.join(target, "to").select(
            "request_id", "_ord", st.alias("st"), F.col("further").alias("to"), (F.col("same") == F.col("to_same")).alias("same")
        ), "requests-chains")
        known.append(moved.where("to is null"))
        going = moved.where("to is not null")
    return known


def _decide_rounds(candidates: DataFrame, checks: DataFrame, produces: DataFrame, live: DataFrame) -> DataFrame:
    """Accepted / rejected state ``(request_id, _ord, st)`` of candidate requests.

    ``checks`` and ``produces`` hold ``(request_id, _ord, organization_id, identifier)``.
    Each round works on the undecided requests and the names they check only; decided
    requests are kept in append-only parts, so late rounds over a few contested names
    cost little however large the batch.
    """
    blocked = checks.join(live, KEY, "left_semi").select("request_id").distinct()
    first = candidates.join(
        blocked.select("request_id", F.lit(True).alias("_b")), "request_id", "left"
    ).select(
        "request_id", "_ord",
        F.when(F.col("_b"), F.lit(REJECTED)).otherwise(F.lit(UNDECIDED)).alias("st"),
    )
    first = materialize(first, "requests-state")
    decided = [first.where(F.col("st") != UNDECIDED)]
    last = first.where(F.col("st") == UNDECIDED)
    undecided = last.select("request_id", "_ord")
    while not undecided.isEmpty():
        open_checks = checks.join(undecided.select("request_id"), "request_id", "left_semi")
        # Requests accepted before the last round have rejected all they stand against.
        claims = produces.join(open_checks.select(*KEY).distinct(), KEY, "left_semi").join(
            last.where(F.col("st") != REJECTED).select("request_id", "st"), "request_id"
        ).select(*KEY, F.struct("_ord", "request_id").alias("_by"), "st")
        st = F.when(F.col("blocked"), REJECTED).when(F.col("waiting"), UNDECIDED).otherwise(ACCEPTED)
        verdicts = undecided.join(_claims_before(open_checks, claims), "request_id", "left").select(
            "request_id", "_ord", st.alias("st"), F.when(st == UNDECIDED, F.col("to")).alias("to"), F.lit(False).alias("same")
        )
        last = _union(_follow(materialize(verdicts, "requests-state"))).select("request_id", "_ord", "st")
        decided.append(last.where(F.col("st") != UNDECIDED))
        undecided = last.where(F.col("st") == UNDECIDED).select("request_id", "_ord")
    return _union(decided)


def decide(requests: DataFrame, taken: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Verdicts of all requests and the typed children of accepted ones.

    ``taken`` holds the ``(organization_id, identifier)`` names live before the batch.
    Returns ``(outcomes, children)``: outcomes without ids (``accepted`` flag instead),
    and every child of requests passing rules 1-6 with ``accepted``.
    """
    checkpoint_dir(requests.sparkSession)
    judged = materialize(judge_shape(spread(requests), order), "requests")
    children = materialize(explode_children(judged), "children")
    # Only names some child could collide with matter; the rest of the taken set is
    # filtered where it is read.
    mentioned = children.select(F.col("_first_org").alias("organization_id"), "identifier").unionByName(
        children.select(*KEY)
    ).where(F.col("organization_id").isNotNull() & F.col("identifier").isNotNull()).distinct()
    live = taken.select(*KEY).join(mentioned, KEY, "left_semi").distinct()

    not_exempt = F.col("identifier") != F.col("_excluded")
    # Rule 7 compares names in the first child's organization, the document rule in the child's own.
    check7 = children.where(F.col("identifier").isNotNull() & not_exempt).select(
        "request_id", "_ord", F.col("_first_org").alias("organization_id"), "identifier", "pos"
    )
    check3 = children.where(F.col("_pre").isNull() & not_exempt).select(
        "request_id", "_ord", "organization_id", "identifier", "pos"
    )
    locally_ok = children.groupBy("request_id").agg(
        F.bool_and(F.col("_pre").isNull() & F.col("_post").isNull()).alias("_ok")
    )
    candidates = (
        judged.where(F.col("_shape").isNull() & F.col("_dups").isNull())
        .join(locally_ok.where("_ok"), "request_id", "left_semi")
        .select("request_id", "_ord")
    )
    checks = (
        check7.unionByName(check3)
        .where(F.col("organization_id").isNotNull())
        .join(candidates.select("request_id"), "request_id", "left_semi")
        .select("request_id", "_ord", *KEY)
        .distinct()
    )
    produces = children.join(candidates.select("request_id"), "request_id", "left_semi").select(
        "request_id", "_ord", *KEY
    )
    state = _decide_rounds(candidates, checks, produces, live)
    accepted = state.where(F.col("st") == ACCEPTED).select("request_id", F.lit(True).alias("accepted"))

    # Messages, against the final accepted set: a name is taken for request r when it is
    # live or produced by an accepted request before r.
    first_accepted = (
        produces.join(accepted, "request_id", "left_semi")
        .groupBy(*KEY)
        .agg(F.min("_ord").alias("_first"))
    )
    names = first_accepted.join(live.select(*KEY, F.lit(True).alias("_live")), KEY, "full")
    taken = F.coalesce(F.col("_live"), F.lit(False)) | F.coalesce(F.col("_first") < F.col("_ord"), F.lit(False))
    present7 = (
        check7.join(names, KEY, "left")
        .where(taken)
        .groupBy("request_id")
        .agg(F.array_join(F.array_sort(F.collect_set("identifier")), ",").alias("_present"))
    )
    child3 = children.join(names, KEY, "left").select(
        "request_id", "pos",
        F.coalesce(
            F.col("_pre"),
            F.when(F.col("_pre").isNull() & not_exempt & taken, F.lit(MSG_ALREADY_PRESENT)),
            F.col("_post"),
        ).alias("_child_msg"),
    )
    first_error = child3.where(F.col("_child_msg").isNotNull()).groupBy("request_id").agg(
        F.min_by("_child_msg", "pos").alias("_child_error")
    )
    a = F.col("_action")
    outcome = (
        judged.join(present7, "request_id", "left")
        .join(first_error, "request_id", "left")
        .join(accepted, "request_id", "left")
    )
    description = (
        F.when(F.col("_shape").isNotNull(), F.col("_shape"))
        .when(F.col("_dups").isNotNull(), F.lit(MSG_DUPLICATE))
        .when(F.col("_present").isNotNull(), F.lit(MSG_PRESENT))
        .when(F.col("_child_error").isNotNull(), F.concat(F.lit("Failure while "), a, F.lit(". Action reverted")))
        .otherwise(F.concat(a, F.lit(" completed successfully")))
    )
    identifier = (
        F.when(F.col("_shape").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("_dups").isNotNull(), F.col("_dups"))
        .when(F.col("_present").isNotNull(), F.col("_present"))
    )
    rule8 = F.col("_shape").isNull() & F.col("_dups").isNull() & F.col("_present").isNull()
    ok = F.coalesce(F.col("accepted"), F.lit(False))
    outcomes = outcome.select(
        "request_id", "_ord", "parent_ids",
        F.when(ok, F.lit("Success")).otherwise(F.lit("Failed")).alias("status"),
        description.alias("description"),
        identifier.alias("identifier"),
        F.when(rule8, F.col("_child_error")).alias("child_error"),
        ok.alias("accepted"),
    )
    kids = children.join(accepted, "request_id", "left").select(
        "*", F.coalesce(F.col("accepted"), F.lit(False)).alias("_acc")
    ).drop("accepted").withColumnRenamed("_acc", "accepted")
    return outcomes, kids


def merge_split_tables(
    requests: DataFrame,
    taken: DataFrame,
    entity_base: int,
    capture_base: int,
    as_of: dt.datetime | None = None,
    order: tuple[str, ...] = ("request_id",),
    pairing: str = "cross",
) -> dict[str, DataFrame]:
    """Output tables of a batch of requests judged against the names in ``taken``.

    New entity and capture ids start after ``entity_base`` and ``capture_base``. Lineage
    edges link every child to every distinct parent (``pairing="cross"``), or the i-th
    child to the i-th listed parent with the shorter list padded by NULL
    (``pairing="zip"``, the side-by-side expansion of the two lists).
    """
    if pairing not in ("cross", "zip"):
        raise ValueError(f"unknown pairing {pairing!r}")
    allow_duplicate_keys(requests.sparkSession)
    stamp = run_time(as_of)
    outcomes, children = decide(requests, taken, list(order))
    rejected_first = ~F.col("accepted")
    numbered = with_positions(children, [rejected_first, F.col("_ord"), F.col("pos")], name="_n", start=1)
    accepted_children = numbered.where("accepted").select(
        "*",
        (F.col("_n") + F.lit(entity_base)).alias("entity_id"),
        (F.col("_n") + F.lit(capture_base)).alias("capture_id"),
    ).withColumnRenamed("description", "doc_description")
    tables = fan_out(accepted_children, stamp)
    ids = accepted_children.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "entity_id"))), lambda s: s["entity_id"]).alias("entity_ids")
    )
    if pairing == "zip":
        side_by_side = F.arrays_zip(F.col("entity_ids").alias("entity_id"), F.col("parent_ids").alias("parent_id"))
        tables["storage_relationship"] = (
            outcomes.where("accepted").select("request_id", "parent_ids").join(ids, "request_id")
            .select(F.inline(side_by_side))
        )
    else:
        parents = outcomes.where("accepted").select(
            "request_id", F.explode(F.array_distinct("parent_ids")).alias("parent_id")
        )
        tables["storage_relationship"] = accepted_children.select("request_id", "entity_id").join(
            parents, "request_id"
        ).select("entity_id", "parent_id")
    tables["outcomes"] = outcomes.join(ids, "request_id", "left").select(*OUTCOME_COLUMNS)
    return tables


def merge_split(
    requests: DataFrame,
    warehouse: DataFrame,
    out_dir: str,
    as_of: dt.datetime | None = None,
    order: tuple[str, ...] = ("request_id",),
    pairing: str = "cross",
) -> DataFrame:
    """Apply merge and split ``requests`` against ``warehouse``.

    Writes, under ``out_dir``, the five storage tables for children of accepted requests,
    ``storage_relationship`` (by default every child x every distinct parent of an
    accepted request; see :func:`merge_split_tables` for ``pairing``) and ``outcomes``,
    and returns the outcomes.
    """
    tables = merge_split_tables(
        requests, live_keys(warehouse), max_key(warehouse, "entity_id"), max_key(warehouse, "capture_id"),
        as_of, order, pairing,
    )
    write_outputs(tables, out_dir)
    return requests.sparkSession.read.parquet(f"{out_dir}/outcomes")


def merge_split_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the whole ``storage_requests`` table of ``data_dir`` in request_id order."""
    out = out_dir or new_output_dir(spark, "merge_split")
    return merge_split(
        read_table(spark, data_dir, "storage_requests"),
        read_table(spark, data_dir, "warehouse_storages"),
        out,
    )
