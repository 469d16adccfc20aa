"""Assign a few hundred whole documents to quotas, matching each quota as closely as the document sizes allow."""

from collections.abc import Sequence

# Above this many tokens, the quota and sizes are rounded to a coarser unit to bound the subset-sum table.
_MAX_EXACT_TOKENS = 1 << 18


def find_closest_subset_sum(sizes: Sequence[int], quota: int) -> list[int]:
    """Return the indices of the positive ``sizes`` whose sum is closest to ``quota``, preferring the lower sum in a tie.

    Among subsets with that sum, earlier indices are preferred: a size is skipped only if including it would make the
    sum unreachable. The reachable sums of each suffix of the list are stored as an integer bitset.
    """
    unit = quota // _MAX_EXACT_TOKENS + 1
    sizes, quota = [max(1, round(size / unit)) for size in sizes], round(quota / unit)
    mask = (1 << 2 * quota + 1) - 1
    suffix_bitsets = [1]
    for size in reversed(sizes):
        suffix_bitsets.append(
            (suffix_bitsets[-1] | suffix_bitsets[-1] << min(size, 2 * quota + 1)) & mask
        )

    reachable = suffix_bitsets.pop()
    shortfall = quota + 1 - (reachable & (2 << quota) - 1).bit_length()
    upper_sums = reachable >> quota
    excess = (upper_sums & -upper_sums).bit_length() - 1
    remaining = (
        quota + excess if upper_sums and excess < shortfall else quota - shortfall
    )
    selected = []
    for index, (size, suffix_bitset) in enumerate(zip(sizes, reversed(suffix_bitsets))):
        if size <= remaining and suffix_bitset >> remaining - size & 1:
            selected.append(index)
            remaining -= size
    return selected


def assign_to_quotas(sizes: Sequence[int], quotas: Sequence[int]) -> list[int]:
    """Return the quota index assigned to each size. Smaller quotas are filled first; the largest gets the remainder."""
    *smaller_indices, largest_index = sorted(range(len(quotas)), key=quotas.__getitem__)
    assignments = [largest_index] * len(sizes)
    for quota_index in filter(quotas.__getitem__, smaller_indices):
        unassigned = [
            index
            for index, assignment in enumerate(assignments)
            if assignment == largest_index
        ]
        for selected in find_closest_subset_sum(
            [sizes[index] for index in unassigned], quotas[quota_index]
        ):
            assignments[unassigned[selected]] = quota_index
    return assignments
