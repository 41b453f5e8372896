"""Gym clients, memberships, workouts and trainers, stored as schemaless JSON documents."""
