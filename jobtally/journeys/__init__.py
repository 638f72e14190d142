"""Visitor journey analytics: sessions, funnels, retention and click attribution."""
