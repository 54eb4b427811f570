"""DuckDB reference SQL for the edge lists in :mod:`modelyard.plans.cells`."""

COMPLETE_CELL_GRAPH_SQL = """
SELECT a.sample_id, a.cell_no AS src_cell, b.cell_no AS dst_cell
FROM tumor_cells a JOIN tumor_cells b ON a.sample_id = b.sample_id AND a.cell_no <> b.cell_no
"""

CONTACT_EDGES_SQL = f"""{COMPLETE_CELL_GRAPH_SQL}
WHERE list_contains(a.contacts, b.cell_no) OR list_contains(b.contacts, a.cell_no)
"""
