"""Approximate metrics from small mergeable sketches, where exact results would shuffle every id."""
