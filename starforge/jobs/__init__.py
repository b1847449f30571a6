"""Batch jobs that build, publish and update the energy warehouse and data mart."""
