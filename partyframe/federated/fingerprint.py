"""Fingerprint a rule so that interrupted training is not resumed with a different one.

The hash covers a function's code, defaults, closure values and referenced globals, recursively. It excludes anything
that varies between runs of the same program: file names, line numbers, memory addresses, and set and dict ordering.
Code from other installed packages is identified by name only.
"""

import dis
import hashlib
import site
import sys
import sysconfig
from collections.abc import Iterator, Mapping, Set
from types import CodeType, FunctionType, ModuleType
from typing import Any

_LIBRARY_PATHS = (
    sysconfig.get_path("stdlib"),
    site.getusersitepackages(),
    *site.getsitepackages(),
)
_PRIMITIVE_TYPES = (type(None), type(...), bool, int, float, complex, str, bytes)


def fingerprint(rule: Any) -> str:
    """Return the hex digest of a rule, or of any other value that can be serialized for a task."""
    return _digest(rule, ()).hex()


def _digest(value: Any, ancestor_ids: tuple[int, ...]) -> bytes:
    if type(value) in _PRIMITIVE_TYPES:
        return hashlib.sha256(ascii(value).encode()).digest()
    if id(value) in ancestor_ids:
        return _digest(f"cycle to {ancestor_ids.index(id(value))}", ())
    digests = [
        _digest(part, (*ancestor_ids, id(value))) for part in _get_hash_parts(value)
    ]
    if isinstance(value, Mapping | Set):
        digests.sort()
    return hashlib.sha256(type(value).__name__.encode() + b"".join(digests)).digest()


def _get_hash_parts(value: Any) -> list:
    match value:
        case Mapping():
            return list(value.items())
        case list() | tuple() | Set():
            return list(value)
        case ModuleType():
            return [value.__name__]
        case FunctionType() | type() if _is_installed(value.__module__):
            return [value.__module__, value.__qualname__, _get_closure_values(value)]
        case FunctionType():
            names = set(_iter_referenced_names(value.__code__))
            dependencies = [
                _get_referenced_members(obj, names)
                for obj in (
                    *_get_closure_values(value),
                    *_get_referenced_globals(value),
                )
            ]
            return [
                value.__code__,
                value.__defaults__,
                value.__kwdefaults__,
                vars(value),
                dependencies,
            ]
        case CodeType():
            return [
                value.co_code,
                value.co_consts,
                value.co_names,
                value.co_argcount,
                value.co_exceptiontable,
            ]
        case type():
            members = {
                name: member
                for name, member in vars(value).items()
                if _is_user_defined_member(name, member)
            }
            return [value.__qualname__, value.__bases__, members]
        case staticmethod() | classmethod():
            return [value.__func__]
        case property():
            return [value.fget]
    try:
        state = value.__reduce_ex__(4)
    except TypeError:
        return [type(value)]
    return (
        [state]
        if isinstance(state, str)
        else [list(item) if isinstance(item, Iterator) else item for item in state]
    )


def _is_installed(module_name: str | None) -> bool:
    package = (module_name or "").partition(".")[0]
    path = getattr(sys.modules.get(module_name), "__file__", None) or ""
    is_first_party = package in ("__main__", __name__.partition(".")[0])
    return not is_first_party and (
        package in sys.stdlib_module_names or path.startswith(_LIBRARY_PATHS)
    )


def _is_user_defined_member(name: str, member: Any) -> bool:
    return isinstance(member, FunctionType) or not name.startswith("__")


def _get_closure_values(function: Any) -> list:
    return (
        [cell.cell_contents for cell in function.__closure__ or ()]
        if isinstance(function, FunctionType)
        else []
    )


def _walk_code_objects(code: CodeType) -> Iterator[CodeType]:
    yield code
    for constant in code.co_consts:
        if isinstance(constant, CodeType):
            yield from _walk_code_objects(constant)


def _iter_referenced_names(code: CodeType) -> Iterator[str]:
    return (
        name
        for code_object in _walk_code_objects(code)
        for name in code_object.co_names
    )


def _get_referenced_globals(function: FunctionType) -> list:
    instructions = (
        instr
        for code in _walk_code_objects(function.__code__)
        for instr in dis.get_instructions(code)
    )
    names = dict.fromkeys(
        instr.argval for instr in instructions if instr.opname == "LOAD_GLOBAL"
    )
    return [function.__globals__.get(name) for name in names]


def _get_referenced_members(value: Any, names: set[str]) -> Any:
    """Return the members of a first-party module that are listed in ``names``, or any other value unchanged."""
    if isinstance(value, ModuleType) and not _is_installed(value.__name__):
        return {name: member for name, member in vars(value).items() if name in names}
    return value
