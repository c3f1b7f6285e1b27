"""Feature table definitions and the batch jobs that build, publish and maintain them."""
