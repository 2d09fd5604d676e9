"""In-memory reference implementation of the Merkle manifest, built level by level."""

import hashlib
from itertools import groupby


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(*values):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_levels(leaves):
    levels = [list(leaves)]
    while len(nodes := levels[-1]) > 1:
        levels.append(
            [digest(*nodes[start : start + 2]) for start in range(0, len(nodes), 2)]
        )
    return levels


def get_proof_path(levels, index):
    """Return a leaf's Merkle proof: the sibling hash at each level, if any, and whether it is the left child."""
    siblings = [(nodes, index >> level ^ 1) for level, nodes in enumerate(levels[:-1])]
    return [
        {"sibling": nodes[pos] if pos < len(nodes) else None, "on_left": pos % 2 == 0}
        for nodes, pos in siblings
    ]


def fold(node, proof):
    for step in proof:
        node = (
            digest(step["sibling"], node)
            if step["on_left"]
            else digest(node, step["sibling"] or "")
        )
    return node


def postorder(levels, level, index=0):
    """Yield (level, digest) for each node of a subtree in post-order."""
    if index < len(levels[level]):
        for child in (2 * index, 2 * index + 1) if level else ():
            yield from postorder(levels, level - 1, child)
        yield level, levels[level][index]


def reference_manifest(entries):
    """Return (id, leaf, subroot, root, proof) for each (group, id, leaf) entry, along with the per-group trees."""
    sorted_entries = sorted(
        entries, key=lambda entry: [(value is not None, value) for value in entry]
    )
    groups = {
        group: list(members)
        for group, members in groupby(sorted_entries, key=lambda entry: entry[0])
    }
    trees = {
        group: build_levels(leaf for *_, leaf in members)
        for group, members in groups.items()
    }
    top_tree = build_levels(levels[-1][0] for levels in trees.values())
    proofs = [
        (
            doc_id,
            leaf,
            levels[-1][0],
            top_tree[-1][0],
            get_proof_path(levels, index) + get_proof_path(top_tree, group_index),
        )
        for group_index, (members, levels) in enumerate(
            zip(groups.values(), trees.values())
        )
        for index, (_, doc_id, leaf) in enumerate(members)
    ]
    return proofs, trees
