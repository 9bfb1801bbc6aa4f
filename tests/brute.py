"""Plain-Python implementations used to check the Spark graph jobs."""

from __future__ import annotations

import heapq
from collections import defaultdict, deque
from fractions import Fraction

from tests.helpers import duck

EDGE_QUERY = """
WITH cur AS (
  SELECT * FROM transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY ingested_at DESC) = 1)
SELECT src_account_id, dst_account_id, count(*) FROM cur
WHERE status = 'completed' AND src_account_id IS NOT NULL AND dst_account_id IS NOT NULL
  AND src_account_id <> dst_account_id GROUP BY 1, 2
"""


def load_graph(folder: str):
    con = duck(folder)
    edges = {(a, b): w for a, b, w in con.sql(EDGE_QUERY).fetchall()}
    accounts = [r[0] for r in con.sql("SELECT account_id FROM accounts").fetchall()]
    vertices = set(accounts) | {a for a, _ in edges} | {b for _, b in edges}
    return sorted(vertices), edges, con


def undirected(edges):
    nb = defaultdict(set)
    w = defaultdict(int)
    for (a, b), c in edges.items():
        nb[a].add(b)
        nb[b].add(a)
        w[(min(a, b), max(a, b))] += c
    return nb, w


def pagerank(vertices, edges, d=0.85, seeds=None, iters=500):
    n = len(vertices)
    out = defaultdict(list)
    wsum = defaultdict(float)
    for (a, b), c in edges.items():
        out[a].append((b, c))
        wsum[a] += c
    if seeds:
        t = {v: (1.0 / len(seeds) if v in seeds else 0.0) for v in vertices}
    else:
        t = {v: 1.0 / n for v in vertices}
    r = dict(t)
    for _ in range(iters):
        nxt = defaultdict(float)
        dang = sum(r[v] for v in vertices if wsum[v] == 0)
        for a, lst in out.items():
            for b, c in lst:
                nxt[b] += r[a] * c / wsum[a]
        r = {v: (1 - d) * t[v] + d * (nxt[v] + dang * t[v]) for v in vertices}
    return r


def eigenvector(vertices, nb, iters=3000):
    x = {v: 1.0 / len(vertices) ** 0.5 for v in vertices}
    for _ in range(iters):
        y = {v: x[v] + sum(x[u] for u in nb[v]) for v in vertices}
        norm = sum(val * val for val in y.values()) ** 0.5
        x = {v: val / norm for v, val in y.items()}
    return x


def scc(vertices, edges):
    adj = defaultdict(list)
    for a, b in edges:
        adj[a].append(b)
    index, low, on, stack, comp = {}, {}, set(), [], {}
    counter = [0]
    for root in vertices:
        if root in index:
            continue
        work = [(root, iter(adj[root]))]
        index[root] = low[root] = counter[0]
        counter[0] += 1
        stack.append(root)
        on.add(root)
        while work:
            v, it = work[-1]
            advanced = False
            for w in it:
                if w not in index:
                    index[w] = low[w] = counter[0]
                    counter[0] += 1
                    stack.append(w)
                    on.add(w)
                    work.append((w, iter(adj[w])))
                    advanced = True
                    break
                if w in on:
                    low[v] = min(low[v], index[w])
            if advanced:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[v])
            if low[v] == index[v]:
                members = []
                while True:
                    w = stack.pop()
                    on.discard(w)
                    members.append(w)
                    if w == v:
                        break
                m = min(members)
                for w in members:
                    comp[w] = (m, len(members))
    return comp


def bfs(nb, s):
    dist = {s: 0}
    q = deque([s])
    while q:
        v = q.popleft()
        for w in nb[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                q.append(w)
    return dist


def betweenness(vertices, nb, sources):
    bc = dict.fromkeys(vertices, 0.0)
    for s in sources:
        if s not in bc:
            continue
        order, pred = [], defaultdict(list)
        sigma = defaultdict(float)
        sigma[s] = 1.0
        dist = {s: 0}
        q = deque([s])
        while q:
            v = q.popleft()
            order.append(v)
            for w in nb[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    pred[w].append(v)
        delta = defaultdict(float)
        for w in reversed(order):
            for v in pred[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                bc[w] += delta[w]
    return bc


def core_numbers(vertices, nb):
    deg = {v: len(nb[v]) for v in vertices}
    core = {}
    heap = [(d, v) for v, d in deg.items()]
    heapq.heapify(heap)
    removed = set()
    k = 0
    while heap:
        d, v = heapq.heappop(heap)
        if v in removed or d != deg[v]:
            continue
        k = max(k, d)
        core[v] = k
        removed.add(v)
        for w in nb[v]:
            if w not in removed:
                deg[w] -= 1
                heapq.heappush(heap, (deg[w], w))
    return core


def label_propagation(vertices, weights, rounds=10):
    adj = defaultdict(list)
    for (a, b), c in weights.items():
        adj[a].append((b, c))
        adj[b].append((a, c))
    lab = {v: v for v in vertices}
    for _ in range(rounds):
        new = {}
        for v in vertices:
            score = defaultdict(float)
            score[lab[v]] += 1
            for u, c in adj[v]:
                score[lab[u]] += c
            new[v] = min(score, key=lambda lb: (-score[lb], lb))
        lab = new
    return lab


def max_spanning_forest(weights):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    out = []
    for (a, b), w in sorted(weights.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1])):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            out.append((a, b, w))
    return out


def least_cost_paths(edges, source):
    """Exact least total cost (sum of 1/n) and fewest hops among least-cost paths."""
    adj = defaultdict(list)
    for (a, b), c in edges.items():
        adj[a].append((b, Fraction(1, c)))
    best = {source: (Fraction(0), 0)}
    heap = [(Fraction(0), 0, source)]
    while heap:
        d, h, v = heapq.heappop(heap)
        if best.get(v) != (d, h):
            continue
        for w, c in adj[v]:
            cand = (d + c, h + 1)
            if w not in best or cand < best[w]:
                best[w] = cand
                heapq.heappush(heap, (cand[0], cand[1], w))
    return best


def louvain(edges):
    """Communities of a weighted undirected graph by the sequential Louvain method: vertex to community."""
    names = sorted({v for e in edges for v in e})
    adj = [defaultdict(float) for _ in names]
    at = {v: i for i, v in enumerate(names)}
    for (a, b), w in edges.items():
        adj[at[a]][at[b]] += w
        adj[at[b]][at[a]] += w
    total, member = 2 * sum(edges.values()), list(range(len(names)))
    inner = [0.0] * len(names)
    while True:
        volume = [sum(row.values()) + own for row, own in zip(adj, inner)]
        label, weight, moved, ever = list(range(len(adj))), list(volume), True, False
        while moved:
            moved = False
            for v, row in enumerate(adj):
                links = defaultdict(float)
                for u, w in row.items():
                    links[label[u]] += w
                old = label[v]
                weight[old] -= volume[v]
                gains = {c: w - volume[v] * weight[c] / total for c, w in links.items()}
                stay = links.get(old, 0.0) - volume[v] * weight[old] / total
                best = max(gains, key=gains.get, default=old)
                label[v] = best if gains.get(best, stay) > stay + 1e-9 else old
                weight[label[v]] += volume[v]
                moved |= label[v] != old
            ever |= moved
        if not ever:
            return dict(zip(names, member))
        number = {c: i for i, c in enumerate(sorted(set(label)))}
        member = [number[label[m]] for m in member]
        smaller, held = [defaultdict(float) for _ in number], [0.0] * len(number)
        for v, row in enumerate(adj):
            held[number[label[v]]] += inner[v]
            for u, w in row.items():
                if label[u] == label[v]:
                    held[number[label[v]]] += w
                else:
                    smaller[number[label[v]]][number[label[u]]] += w
        adj, inner = smaller, held


def modularity(edges, label):
    total, inside, volume = sum(edges.values()), 0, defaultdict(float)
    for (a, b), w in edges.items():
        inside += w * (label[a] == label[b])
        volume[label[a]] += w
        volume[label[b]] += w
    return inside / total - sum((v / (2 * total)) ** 2 for v in volume.values())


def parts_without(nb, start, vertex=None, tie=None):
    """Sizes of what is left of start's component without a vertex or a tie."""
    left, sizes = set(bfs(nb, start)) - {vertex}, []
    while left:
        queue, seen = [next(iter(left))], set()
        while queue:
            v = queue.pop()
            if v not in seen:
                seen.add(v)
                queue += [u for u in nb[v] if u != vertex and {u, v} != tie]
        left -= seen
        sizes.append(len(seen))
    return sizes


def weak_points(nb):
    """Every vertex and tie removed in turn."""
    rows = []
    for v in nb:
        sizes = parts_without(nb, v, vertex=v)
        if len(sizes) > 1:
            rows.append(("account", v, v, len(sizes), sum(sizes) - max(sizes)))
        for u in nb[v]:
            if v < u and len(sizes := parts_without(nb, v, tie={u, v})) > 1:
                rows.append(("tie", v, u, len(sizes), min(sizes)))
    return sorted(rows)


def dense_circles(nb):
    """Truss numbers by peeling one tie at a time, and circles by searching each level."""
    ties = {(a, b) for a in nb for b in nb[a] if a < b}
    support = {e: len(nb[e[0]] & nb[e[1]]) for e in ties}
    left = {v: set(n) for v, n in nb.items()}
    truss, k = {}, 2
    alive = set(ties)
    while alive:
        weak = [e for e in alive if len(left[e[0]] & left[e[1]]) < k - 1]
        if not weak:
            k += 1
        for a, b in weak:
            truss[a, b] = k
            alive.discard((a, b))
            left[a].discard(b)
            left[b].discard(a)
    rows = []
    for (a, b), k in truss.items():
        circle = {v: {u for u in nb[v] if truss[min(u, v), max(u, v)] >= k} for v in nb}
        rows.append((a, b, support[a, b], k, min(bfs(circle, a))))
    return sorted(rows)
