"""Split forests into blocks of trees that can be reused across similar hyperparameter settings.

A tree does not depend on the forest's size, so a small forest is a prefix of a larger one.
Likewise, a split does not depend on its descendants, so a forest that stops splitting at larger
nodes or at a lower depth is a pruned version of a deeper one.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from straintrace.models.forest import ForestSettings

TREES_PER_SHARED_BLOCK = 100


@dataclass(frozen=True)
class TreeBlock:
    """The parameters that, with the training data, determine the trees of one MLlib fit."""

    first_tree: int
    n_trees: int
    max_depth: int
    max_features: str
    min_samples_leaf: int
    max_bins: int
    seed: int
    bootstrap: bool = True


@dataclass(frozen=True)
class CandidateGroup:
    """Search candidates that share trees. `members` maps each candidate's index to its blocks."""

    members: dict[int, list[TreeBlock]]

    @property
    def blocks(self) -> list[TreeBlock]:
        """The distinct blocks across all candidates."""
        return list(
            dict.fromkeys(block for plan in self.members.values() for block in plan)
        )


def plan_tree_blocks(settings: ForestSettings, trees_per_block: int) -> list[TreeBlock]:
    """Split a forest into blocks of at most `trees_per_block` trees."""
    return [
        TreeBlock(
            first_tree,
            min(trees_per_block, settings.n_estimators - first_tree),
            settings.max_depth,
            settings.max_features,
            settings.min_samples_leaf,
            settings.max_bins,
            settings.seed,
        )
        for first_tree in range(0, settings.n_estimators, trees_per_block)
    ]


def group_candidates(
    candidates: Sequence[ForestSettings], share_depths: bool
) -> list[CandidateGroup]:
    """Group candidates so that no two groups share a block, ordered by descending estimated cost.

    With `share_depths`, blocks that differ only in `max_depth` are replaced by the deepest one.
    """

    def get_sharing_key(block: TreeBlock) -> TreeBlock:
        return replace(block, max_depth=0) if share_depths else block

    plans = [
        plan_tree_blocks(settings, TREES_PER_SHARED_BLOCK) for settings in candidates
    ]
    sorted_blocks = sorted(
        (block for plan in plans for block in plan), key=lambda block: block.max_depth
    )
    deepest = {get_sharing_key(block): block for block in sorted_blocks}
    groups = defaultdict(dict)
    for idx, plan in enumerate(plans):
        groups[replace(get_sharing_key(plan[0]), n_trees=0)][idx] = [
            deepest[get_sharing_key(block)] for block in plan
        ]
    return sorted(
        map(CandidateGroup, groups.values()), key=_estimate_cost, reverse=True
    )


def _estimate_cost(family: CandidateGroup) -> tuple[bool, int]:
    uses_large_feature_subset = family.blocks[0].max_features not in ("sqrt", "log2")
    return uses_large_feature_subset, sum(
        block.n_trees * block.max_depth for block in family.blocks
    )
