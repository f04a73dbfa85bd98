"""Quality-checked retail analytics on Spark: validate, load, build marts, publish and report."""
