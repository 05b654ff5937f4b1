import numpy as np
import pyarrow as pa

from tributary.llm.groups import small_batches
from tributary.llm.near_duplicates import COORDINATES, MATCHES, _agreeing, fingerprints, shingle_sets
from tributary.llm.words import split_words


def test_slices_give_the_same_as_whole_arrays():
    texts = pa.array([f"Été {i} Zwölf ünd {i * 7}" if i % 5 else None for i in range(3000)])
    whole = fingerprints(*shingle_sets(texts, 4))
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    parts = list(small_batches([batch], "text", 2000))
    assert len(parts) > 10 and sum(p.num_rows for p in parts) == 3000
    assert [f for p in parts for f in fingerprints(*shingle_sets(p.column(0), 4))] == whole.tolist()
    assert split_words(texts.slice(1001, 3))[1].to_pylist() == split_words(pa.array(texts.to_pylist()[1001:1004]))[1].to_pylist()


def test_links_of_a_posting_list_join_what_agrees():
    chosen = np.random.default_rng(3)
    lists = []
    for key in range(60):
        # Copies of a few signatures, each with up to 20 changed coordinates.
        own = chosen.integers(0, 256, (3, COORDINATES), np.uint8)[chosen.integers(0, 3, key % 12 + 1)]
        changed = chosen.random(own.shape) < chosen.integers(0, 20, (len(own), 1)) / COORDINATES
        lists.append(np.where(changed, chosen.integers(0, 256, own.shape, np.uint8), own))
    marks, keys = np.concatenate(lists), np.repeat(np.arange(60), [len(x) for x in lists])
    zeros, nodes = np.zeros(len(keys), np.int64), np.arange(len(keys))
    batch = pa.record_batch([keys, zeros, zeros, nodes, pa.array([m.tobytes() for m in marks], pa.binary())], names=["key", "low", "high", "node", "marks"])
    links = {(a, b) for out in _agreeing([batch]) for a, b in zip(*(c.to_pylist() for c in out.columns))}
    pairs = {(a, b) for a in nodes for b in nodes[:a] if keys[a] == keys[b] and (marks[a] == marks[b]).sum() >= MATCHES}
    assert pairs and {(max(x), min(x)) for x in links} <= pairs

    def groups(edges):
        least = nodes.copy()
        for a, b in edges:
            least[least == max(least[a], least[b])] = min(least[a], least[b])
        return least.tolist()

    assert groups(links) == groups(pairs)
