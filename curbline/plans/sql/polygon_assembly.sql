SELECT shape_id, ring_no, polygon_no, role, orphan FROM ($assembled_rings)
