"""A stand-in for a key-value store, made up for the tests: a file per field."""


def file_client(folder):
    """A factory of clients, defined inside so that tasks get its code as well."""
    import os
    from urllib.parse import quote

    class Client:
        def path(self, name, key):
            return os.path.join(folder, quote(f"{name}/{key}", safe=""))

        def hget(self, name, key):
            if not os.path.exists(self.path(name, key)):
                return None
            with open(self.path(name, key)) as source:
                return source.read()

        def hset(self, name, key, value):
            os.makedirs(folder, exist_ok=True)
            with open(self.path(name, key), "w") as out:
                out.write(value)

    return lambda: Client()
