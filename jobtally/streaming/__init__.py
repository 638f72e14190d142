"""Checkpointed streaming versions of the scheduled jobs that do not drop late events.

Each job returns an unstarted writer; ``runner.drain`` runs it over the available data, and
``runner.start_periodic_query`` runs it indefinitely.

Events can arrive weeks late, so state is kept on disk and by default never evicted. Jobs with
unbounded state accept a ``lateness`` threshold that bounds it, at the cost of dropping later events.
"""
