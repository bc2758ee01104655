"""Monitoring and analytics for the job service: status events, stored requests and job chains."""
