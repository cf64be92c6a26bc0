"""Triangle analytics on Spark DataFrames.

Exact triangle counts and listings, colour-sparsified estimates with their repetitions and
medians, colour-group diagnostics, strict ingest of edge-list text, run-request handling
and incremental streaming jobs. Every operator maps DataFrames to DataFrames built from
Spark's own expressions, so Catalyst plans the work and no Python runs per row.
"""

from trikit.functions.coloring import Coloring, color_of, colorings_frame, draw_colorings
from trikit.operators.edges import edge_count, graph_dirt_summary, simple_edges, vertices
from trikit.operators.triangles import exact_triangle_count, list_triangles, triangle_count, triangles_by_color_triple
from trikit.operators.coloring import (
    color_class_load,
    color_triple_edges,
    color_vertices,
    monochromatic_edges,
    sparsification_ratio,
    triangles_by_color,
    triangles_by_color_all_trials,
    triple_group_load,
)
from trikit.operators.estimate import (
    approx_triangle_count,
    approx_trials,
    estimate_error,
    estimate_error_by_colors,
    estimate_sweep,
    median_triangle_estimate,
)

__all__ = [
    "Coloring",
    "color_of",
    "colorings_frame",
    "draw_colorings",
    "edge_count",
    "graph_dirt_summary",
    "simple_edges",
    "vertices",
    "exact_triangle_count",
    "list_triangles",
    "triangle_count",
    "triangles_by_color_triple",
    "color_class_load",
    "color_triple_edges",
    "color_vertices",
    "monochromatic_edges",
    "sparsification_ratio",
    "triangles_by_color",
    "triangles_by_color_all_trials",
    "triple_group_load",
    "approx_triangle_count",
    "approx_trials",
    "estimate_error",
    "estimate_sweep",
    "median_triangle_estimate",
    "estimate_error_by_colors",
]
