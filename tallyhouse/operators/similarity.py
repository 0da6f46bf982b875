"""Exact edit-distance joins that never compare all names of a group.

Cut a name into segments. One or two edits touch at most that many segments, so a similar name still
holds all the other segments, nearly in place. Each name is therefore filed under a few signatures (the
name with some segments left out), and only names that share a signature are compared.

Coarse cuts give few signatures, but many names may share one, such as a common surname. The names under
such a crowded signature aren't compared; they go on to a pass with finer cuts, where a signature covers
more of the name. So no pair is missed, and only the names that need fine cuts pay for them.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import complex_literal
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import broadcast_if_small, total_bytes
from tallyhouse.session import materialize, materialize_all

# A signature costs about as much to build and shuffle as this many comparisons of names.
COMPARISONS_PER_SIGNATURE = 3


class EditGap(NamedTuple):
    """Where the edits may lie in a name.

    The segments ``first`` and ``last`` are left out. Edits in the first have moved the middle part by
    ``shift`` characters, and all edits together have lengthened the name by ``growth``.
    """

    first: int
    last: int
    shift: int
    growth: int


def _enumerate_gaps(segments: int, max_edits: int) -> list[EditGap]:
    steps = (-1, 0, 1)
    if max_edits == 1:
        return [
            EditGap(only, only, 0, growth)
            for only, growth in product(range(segments), steps)
        ]
    gaps = []
    for first, last in combinations(range(segments), 2):
        if last == first + 1:
            gaps += [EditGap(first, last, 0, growth) for growth in range(-2, 3)]
        else:
            gaps += [
                EditGap(first, last, one, one + other)
                for one, other in product(steps, steps)
            ]
    return gaps


def _iter_segment_counts(max_edits: int) -> Iterator[int]:
    segments = max_edits + 1
    while True:
        yield segments
        segments = 2 * segments - max_edits + 1


def _with_signatures(
    names: DataFrame, group: Sequence[str], segments: int, gaps: list[EditGap]
) -> DataFrame:
    """One row per name and gap, with a hash of what remains of the name around the gap."""
    first = F.col("first")
    last = F.col("last")
    shift = F.col("shift")
    unedited_length = F.col("length") - F.col("growth")

    def start_of(segment: Column) -> Column:
        return (unedited_length.cast("long") * segment / segments).cast("int")

    head = F.left("name", start_of(first))
    middle = F.substr(
        "name", start_of(first + 1) + shift + 1, start_of(last) - start_of(first + 1)
    )
    tail = F.right("name", unedited_length - start_of(last + 1))
    signature = F.xxhash64(*group, unedited_length, first, last, head, middle, tail)
    all_gaps = complex_literal(
        [gap._asdict() for gap in gaps],
        "array<struct<first int, last int, shift int, growth int>>",
    )
    return (
        names.withColumn("length", F.length("name"))
        .select("*", F.inline(all_gaps))
        .filter(unedited_length >= 0)
        .select(*names.columns, signature.alias("signature"))
    )


def _find_similar_pairs(
    sought: DataFrame, offered: DataFrame, group: Sequence[str], max_edits: int
) -> DataFrame:
    details = F.struct(
        *(column for column in offered.columns if column not in (*group, "signature"))
    )
    # Size estimates overlook the many signatures per name, so a broadcast is ruled out.
    offered = offered.select("signature", *group, details.alias("similar")).hint(
        "merge"
    )
    pairs = sought.join(offered, ["signature", *group]).drop("signature")
    return pairs.withColumn(
        "distance", F.levenshtein("name", "similar.name", max_edits)
    ).filter("distance >= 0")


def join_similar_names(
    probes: DataFrame, targets: DataFrame | None, group: Sequence[str], max_edits: int
) -> DataFrame:
    """Each probe row with each target row of its group whose name is at most ``max_edits`` away.

    Both inputs have the non-null ``group`` columns and ``name``, and are read several times; reduce copies
    of a name beforehand. The target's other columns come as the struct ``similar``, beside the ``distance``.
    Without targets, the probes are compared with each other and each pair of different names comes once.
    """
    if max_edits not in (1, 2):
        raise ValueError("max_edits must be 1 or 2")
    among_themselves = targets is None
    targets = probes if among_themselves else targets
    found = []
    for segments, finer in pairwise(_iter_segment_counts(max_edits)):
        gaps = [
            gap
            for gap in _enumerate_gaps(segments, max_edits)
            if gap.growth >= 0 or not among_themselves
        ]
        sought = _with_signatures(probes, group, segments, gaps)
        offered = _with_signatures(
            targets,
            group,
            segments,
            [gap for gap in gaps if gap.shift == gap.growth == 0],
        )

        most_sharing = COMPARISONS_PER_SIGNATURE * len(
            _enumerate_gaps(finer, max_edits)
        )
        sharing = (
            offered.filter(F.length("name") > segments).groupBy("signature").count()
        )
        crowded = materialize(
            sharing.filter(F.col("count") > most_sharing).select("signature")
        )
        crowded_bytes = crowded.agg(total_bytes(crowded)).first()[0]
        if not crowded_bytes:
            found.append(_find_similar_pairs(sought, offered, group, max_edits))
            break
        crowded = broadcast_if_small(crowded, crowded_bytes)
        settled = [
            side.join(crowded, "signature", "left_anti") for side in (sought, offered)
        ]
        found.append(_find_similar_pairs(*settled, group, max_edits))
        probes, targets = materialize_all(
            *(
                side.join(crowded, "signature", "left_semi")
                .drop("signature")
                .distinct()
                for side in (sought, offered)
            )
        )

    pairs = union_all(found)
    if among_themselves:
        pairs = pairs.filter(
            "length(name) > length(similar.name) OR name > similar.name"
        )
    return pairs.distinct()
