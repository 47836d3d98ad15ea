"""Pure Python reference implementations of the iterative algorithms, favouring clarity."""

import heapq
import math
from collections import Counter, defaultdict


def haversine_m(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def connected_components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, labels = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def shortest_paths(edge_costs: dict, start_nodes) -> dict:
    """Return ``(cost, hops)`` of the cheapest path to each reachable node; fewest hops on ties."""
    adjacency = defaultdict(list)
    distances = {}
    frontier = sorted((0, 0, node) for node in start_nodes)
    for (source, target), cost in edge_costs.items():
        adjacency[source].append((target, cost))
    while frontier:
        path_cost, hops, node = heapq.heappop(frontier)
        if node not in distances:
            distances[node] = (path_cost, hops)
            for target, cost in adjacency[node]:
                heapq.heappush(frontier, (path_cost + cost, hops + 1, target))
    return distances


def page_rank(edges: list) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(a for a, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * mass
            for node, mass in contributions.items()
        }
    return scores


def despike(track: list) -> list:
    """Drop speed outliers from time-ordered ``(time, lat, lon)`` fixes.

    Each retained fix is returned with the number of fixes dropped immediately before it.
    """
    valid_fixes, n_dropped = [(*track[0], 0)], 0
    for fix in track[1:]:
        seconds = (fix[0] - valid_fixes[-1][0]).total_seconds()
        if seconds > 600 or haversine_m(valid_fixes[-1][1:3], fix[1:]) <= 40 * seconds:
            valid_fixes.append((*fix, n_dropped))
            n_dropped = 0
        else:
            n_dropped += 1
    return valid_fixes


def track_end_times(fixes: list) -> list:
    """Assign each fix to the most recent track within range and append that track's end time."""
    tracks = []
    for fix in fixes:
        matched_track = []
        for index in reversed(range(len(tracks))):
            seconds = (fix[0] - tracks[index][-1][0]).total_seconds()
            if seconds > 600:
                break
            if haversine_m(tracks[index][-1][1:], fix[1:]) <= 40 * seconds:
                matched_track = tracks.pop(index)
                break
        tracks.append([*matched_track, fix])
    return [(*fix, track[-1][0]) for track in tracks for fix in track]


def maximum_matching_size(candidates: dict) -> int:
    """Return the size of a maximum bipartite matching, found one augmenting path at a time."""
    matching = {}

    def try_augment(key, visited: set) -> bool:
        for candidate in candidates[key]:
            if candidate not in visited:
                visited.add(candidate)
                if candidate not in matching or try_augment(
                    matching[candidate], visited
                ):
                    matching[candidate] = key
                    return True
        return False

    return sum(try_augment(key, set()) for key in candidates)


def simplify_track(fixes: list) -> set:
    """Simplify one shift's time-ordered ``(time, lat, lon)`` fixes with Douglas-Peucker."""
    retained = {fixes[0], fixes[-1]}
    segments = [fixes]
    while segments:
        segment = segments.pop()
        first, last, errors = segment[0], segment[-1], []
        for time, *position in segment[1:-1]:
            fraction = (time - first[0]) / (last[0] - first[0])
            interpolated = [a + (b - a) * fraction for a, b in zip(first[1:], last[1:])]
            errors.append(haversine_m(position, interpolated))
        if errors and max(errors) > 50:
            split_index = 1 + errors.index(max(errors))
            retained.add(segment[split_index])
            segments += [segment[: split_index + 1], segment[split_index:]]
    return retained
