"""Read, load, revise and validate the statistical cubes."""
