"""A directed proximity graph with robustly pruned edges, built and searched in batches."""

from __future__ import annotations

import numpy as np

BATCH = 512


class ProximityGraph:
    """Greedy search over the graph finds near points by squared Euclidean distance.

    Points are inserted in batches: a beam search proposes neighbours, and pruning keeps a
    candidate only if no kept neighbour is closer to it by the factor `relax`, which leaves
    short and long edges in diverse directions.
    """

    def __init__(self, points: np.ndarray, degree: int = 32, beam: int = 64, relax: float = 1.2) -> None:
        self.points = np.ascontiguousarray(points, np.float32)
        self.squares = np.einsum("nd,nd->n", self.points, self.points)
        self.degree, self.beam, self.relax = degree, beam, relax
        n = len(points)
        self.edges = np.full((n, degree), -1, np.int64)
        centre = self.points.mean(0)
        order = np.random.default_rng(7).permutation(n)
        self.start = int(((self.points - centre) ** 2).sum(1).argmin())
        order = np.concatenate(([self.start], order[order != self.start]))
        done = min(n, 2 * degree)
        first = order[:done]
        self._connect(first, np.tile(first, (done, 1)))
        while done < n:
            new = order[done : done + min(done, BATCH)]
            self._connect(new, self.search(self.points[new], beam)[0])
            done += len(new)
        for at in range(0, n, BATCH):  # once more, now that every point can be proposed
            again = order[at : at + BATCH]
            self._connect(again, np.concatenate((self.search(self.points[again], beam)[0], self.edges[again]), 1))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and squared distances (less |query|^2) of the nearest points met, best first;
        -1 where fewer were met."""
        rows = np.arange(len(queries))
        ids = np.full((len(queries), beam), -1, np.int64)
        far = np.full((len(queries), beam), np.inf, np.float32)
        opened = np.zeros((len(queries), beam), bool)
        seen = np.zeros((len(queries), len(self.points)), bool)
        ids[:, 0] = self.start
        far[:, 0] = self.squares[self.start] - 2 * queries @ self.points[self.start]
        seen[:, self.start] = True
        while len(rows):
            waiting = ~opened[rows] & (ids[rows] >= 0)
            slot = waiting.argmax(1)
            going = waiting[np.arange(len(rows)), slot]
            rows, slot = rows[going], slot[going]
            if not len(rows):
                break
            opened[rows, slot] = True
            near = self.edges[ids[rows, slot]]
            fresh = (near >= 0) & ~seen[rows[:, None], near]
            seen[rows[:, None], np.where(fresh, near, self.start)] = True
            distance = self.squares[near] - 2 * np.matmul(self.points[near], queries[rows][:, :, None])[:, :, 0]
            all_far = np.concatenate((far[rows], np.where(fresh, distance, np.inf)), 1)
            best = np.argsort(all_far, 1, kind="stable")[:, :beam]
            far[rows] = np.take_along_axis(all_far, best, 1)
            ids[rows] = np.take_along_axis(np.concatenate((ids[rows], np.where(fresh, near, -1)), 1), best, 1)
            opened[rows] = np.take_along_axis(np.concatenate((opened[rows], ~fresh), 1), best, 1)
        return np.where(np.isfinite(far), ids, -1), far

    def _connect(self, points: np.ndarray, candidates: np.ndarray) -> None:
        """Choose the edges of `points` among the candidates and offer the way back."""
        self.edges[points] = self._prune(points, candidates)
        source = np.repeat(points, self.degree)
        target = self.edges[points].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        if not len(target):
            return
        begin = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        nodes, incoming = target[begin], np.diff(np.append(begin, len(target)))
        place = np.arange(len(target)) - np.repeat(begin, incoming)
        room = 2 * self.degree  # of many new edges to one point, the first are offered
        offered = np.full((len(nodes), room), -1, np.int64)
        row = np.repeat(np.arange(len(nodes)), incoming)
        offered[row[place < room], place[place < room]] = source[place < room]
        for at in range(0, len(nodes), BATCH):
            some = nodes[at : at + BATCH]
            self.edges[some] = self._prune(some, np.concatenate((self.edges[some], offered[at : at + BATCH]), 1))

    def _prune(self, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        candidates = np.sort(candidates, 1)
        repeated = np.concatenate((np.zeros((len(points), 1), bool), candidates[:, 1:] == candidates[:, :-1]), 1)
        alive = (candidates >= 0) & ~repeated & (candidates != points[:, None])
        vectors, squares = self.points[candidates], self.squares[candidates]
        own = squares - 2 * np.matmul(vectors, self.points[points][:, :, None])[:, :, 0] + self.squares[points][:, None]
        between = squares[:, :, None] + squares[:, None, :] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
        rows = np.arange(len(points))
        kept = np.full((len(points), self.degree), -1, np.int64)
        for k in range(self.degree):
            nearest = np.where(alive, own, np.inf).argmin(1)
            found = alive[rows, nearest]
            if not found.any():
                break
            kept[found, k] = candidates[rows, nearest][found]
            alive &= self.relax**2 * between[rows, nearest] > own
            alive[rows, nearest] = False
        return kept
