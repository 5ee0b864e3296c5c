"""Brute-force reference implementations of the operators: slow, but easy to verify."""

from collections import defaultdict


def allocate_sequentially(claims):
    """Allocate keys greedily in ascending claimant order and return a row per claimant that gets all its keys."""
    allocated_keys, accepted = set(), []
    for claimant in sorted({claimant for claimant, _ in claims}):
        keys = {key for requester, key in claims if requester == claimant}
        if not keys & allocated_keys:
            allocated_keys |= keys
            accepted.append((claimant,))
    return accepted


def sets_by_intersection(basket_items, min_support):
    """Return every frequent itemset of two or more items with its support (number of baskets)."""
    baskets_by_item = defaultdict(set)
    for basket, item in basket_items:
        baskets_by_item[item].add(basket)
    support_counts, level = {}, {
        (item,): baskets for item, baskets in baskets_by_item.items()
    }
    while level:
        candidates = {
            (*itemset, item): baskets & baskets_by_item[item]
            for itemset, baskets in level.items()
            for item in baskets_by_item
            if item > itemset[-1]
        }
        level = {
            itemset: baskets
            for itemset, baskets in candidates.items()
            if len(baskets) >= min_support
        }
        support_counts |= {itemset: len(baskets) for itemset, baskets in level.items()}
    return support_counts
