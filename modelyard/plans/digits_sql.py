"""DuckDB reference SQL for the reshape query in :mod:`modelyard.plans.digits`."""

CONDITIONED_IMAGES_SQL = """
SELECT image_id, [pixels[28 * r + 1:28 * r + 28]::INT[] FOR r IN range(28)] AS grid,
       pixels::INT[] || [(label IS NOT DISTINCT FROM digit)::INT FOR digit IN range(10)] AS conditioned
FROM digit_images WHERE len(pixels) = 784 AND len([p FOR p IN pixels IF p BETWEEN 0 AND 255]) = 784
"""
