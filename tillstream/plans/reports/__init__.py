"""Definitions of the four standard reports and the batch jobs that write and maintain them."""
