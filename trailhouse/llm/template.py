"""Chat template compiler: parses source to a syntax tree, folds constants, then emits closures.

The language is a small subset of Jinja::

    {{ expression }}                                    output
    {% for message in messages %} ... {% endfor %}      once, at the top level
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}            text included in the loss mask
    {# comment #}                                       a dash inside a tag trims whitespace

Expressions support literals, caller-supplied constants, ``message.role``, ``message.content``,
``loop.index``, ``loop.index0``, ``loop.first``, ``loop.last``, ``loop.length``, ``+ ~ - %``,
comparisons, ``in``, ``and``, ``or``, ``not``, ``a if test else b`` and a few string filters.

The sandbox allows nothing else. Templates are never evaluated as Python code and cannot access
arbitrary attributes or functions, and allowing only one loop bounds the rendering time.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

VARIABLES = (
    "message.role",
    "message.content",
    "loop.index",
    "loop.index0",
    "loop.first",
    "loop.last",
    "loop.length",
)

_FILTERS = {
    "trim": lambda value: str(value).strip(),
    "upper": lambda value: str(value).upper(),
    "lower": lambda value: str(value).lower(),
    "capitalize": lambda value: str(value).capitalize(),
    "length": lambda value: len(str(value)),
}
_OPERATORS = {
    "Add": lambda a, b: f"{a}{b}" if str in (type(a), type(b)) else a + b,
    "RShift": lambda a, b: f"{a}{b}",
    "Sub": operator.sub,
    "Mod": lambda a, b: int(a) % int(b),
    "Eq": operator.eq,
    "NotEq": operator.ne,
    "Lt": operator.lt,
    "LtE": operator.le,
    "Gt": operator.gt,
    "GtE": operator.ge,
    "In": lambda a, b: a in b,
    "NotIn": lambda a, b: a not in b,
    "And": lambda *values: all(values),
    "Or": lambda *values: next(filter(None, values), values[-1]),
    "Not": operator.not_,
    "List": lambda *values: values,
}
_FUNCTIONS = _FILTERS | _OPERATORS
_STRING = r"""'(?:\\.|[^\\'])*'|"(?:\\.|[^\\"])*\""""
_TAG = re.compile(
    rf"\{{#.*?#\}}|\{{([{{%])(-?)((?:{_STRING}|[^'\"])*?)(-?)[}}%]\}}", re.DOTALL
)
# Map Jinja operators to Python ones of similar precedence so Python's parser can be reused.
_OPERATOR_REWRITES = {"|": "@", "~": ">>"}


class TemplateError(ValueError):
    """The template is malformed or uses a feature that the sandbox doesn't support."""


@dataclass(frozen=True)
class Node:
    """A syntax tree node.

    Expressions are a ``constant`` or ``name`` with its ``value``, or a ``call`` of the function
    named by ``value``. Statements are ``text``, ``output``, ``block``, ``generation`` and ``loop``.
    An ``if`` has a test and two branches, and can be either an expression or a statement.
    """

    kind: str
    children: tuple["Node", ...] = ()
    value: object = None


@dataclass
class RenderBuffer:
    """Rendered text and its loss mask spans, as code point offsets."""

    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0

    def write(self, text: str) -> None:
        """Append text to the buffer."""
        self.pieces.append(text)
        self.length += len(text)


Renderer = Callable[[dict, RenderBuffer], None]


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    return _parse_block(_lex(source), ("",))[0]


def fold_constants(node: Node, constants: Mapping[str, object]) -> Node:
    """Return the tree with every subtree that doesn't depend on the conversation evaluated.

    Outputs are split into literal template text and interpolated values; only values get escaped.
    """
    children = tuple(fold_constants(child, constants) for child in node.children)
    match node.kind, children:
        case "name", _ if node.value in constants:
            return Node("constant", value=constants[node.value])
        case "call", _ if all(child.kind == "constant" for child in children):
            try:
                return Node(
                    "constant",
                    value=_FUNCTIONS[node.value](*(c.value for c in children)),
                )
            except (TypeError, ValueError, ArithmeticError) as error:
                raise TemplateError(str(error)) from None
        case "if", (Node("constant", value=test), then, otherwise):
            return then if test else otherwise
        case "output", (Node("constant", value=value),):
            return Node("text", value=str(value))
        case "output", (Node("if", (test, *branches)),):
            return fold_constants(
                Node("if", (test, *map(_output_node, branches))), constants
            )
        case "output", (
            Node("call", operands, "Add" | "RShift") as concat,
        ) if _is_text(concat):
            return fold_constants(
                Node("block", tuple(map(_output_node, operands))), constants
            )
        case "block", _:
            return Node("block", _flatten_statements(children))
    return Node(node.kind, children, node.value)


def compile_renderer(node: Node, escape: Callable[[str, bool], str]) -> Renderer:
    """Compile a statement to a render closure. ``escape(value, is_content)`` sanitises values."""
    match node:
        case Node("text", value=text):
            return lambda scope, buffer: buffer.write(text)
        case Node("output", (expression,)):
            evaluate = _compile_expression(expression)
            is_content = "message.content" in names(expression)
            return lambda scope, buffer: buffer.write(
                escape(str(evaluate(scope)), is_content)
            )
        case Node("if", (test, then, otherwise)):
            condition = _compile_expression(test)
            render_then = compile_renderer(then, escape)
            render_else = compile_renderer(otherwise, escape)
            return lambda scope, buffer: (
                render_then if condition(scope) else render_else
            )(scope, buffer)
        case Node("loop"):
            raise TemplateError(
                "the loop over messages must stand once, at the top level"
            )
    child_renderers = [compile_renderer(child, escape) for child in node.children]
    is_generation = node.kind == "generation"

    def render(scope: dict, buffer: RenderBuffer) -> None:
        start = buffer.length
        first_span_index = len(buffer.spans)
        for render_child in child_renderers:
            render_child(scope, buffer)
        if is_generation:
            buffer.spans[first_span_index:] = [(start, buffer.length)]

    return render


def names(node: Node) -> set[str]:
    """Return the names of the variables referenced in a tree."""
    return (
        {node.value} if node.kind == "name" else set().union(*map(names, node.children))
    )


def _compile_expression(node: Node) -> Callable[[dict], object]:
    operands = [_compile_expression(child) for child in node.children]
    match node:
        case Node("constant", value=value):
            return lambda scope: value
        case Node("name", value=name):
            return operator.itemgetter(name)
        case Node("if"):
            return lambda scope: operands[1 if operands[0](scope) else 2](scope)
    function = _FUNCTIONS[node.value]
    return lambda scope: function(*[operand(scope) for operand in operands])


def _lex(source: str) -> Iterator[Node | str]:
    """Yield text and outputs as nodes and statements as strings, then an empty string for EOF."""
    position, trim_start = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if trim_start else text
        yield Node("text", value=text.rstrip() if tag and tag[2] else text)
        if tag:
            position, trim_start = tag.end(), bool(tag[4])
            if tag[1]:
                yield (
                    _output_node(_parse_expression(tag[3]))
                    if tag[1] == "{"
                    else tag[3].strip() or "%"
                )
    yield ""


def _parse_block(
    tokens: Iterator[Node | str], end_tags: tuple[str, ...]
) -> tuple[Node, str]:
    """Parse statements up to one of ``end_tags``, and return the block and its closing tag."""
    nodes = []
    for token in tokens:
        if isinstance(token, Node):
            nodes.append(token)
            continue
        match token.split() or [""]:
            case [keyword, *_] if keyword in end_tags:
                return Node("block", tuple(nodes)), token
            case ["if", *_]:
                nodes.append(_parse_if(token.removeprefix("if"), tokens))
            case ["generation"]:
                nodes.append(
                    Node("generation", _parse_block(tokens, ("endgeneration",))[:1])
                )
            case ["for", "message", "in", "messages"]:
                nodes.append(Node("loop", _parse_block(tokens, ("endfor",))[:1]))
            case [keyword, *_] if keyword:
                raise TemplateError(f"unexpected statement: {token}")
    raise TemplateError(f"{end_tags[-1]} is missing")


def _parse_if(test: str, tokens: Iterator[Node | str]) -> Node:
    then, end_tag = _parse_block(tokens, ("elif", "else", "endif"))
    otherwise = Node("block")
    if end_tag.startswith("elif"):
        otherwise = _parse_if(end_tag.removeprefix("elif"), tokens)
    elif end_tag == "else":
        otherwise, _ = _parse_block(tokens, ("endif",))
    return Node("if", (_parse_expression(test), then, otherwise))


def _parse_expression(source: str) -> Node:
    def rewrite_token(match: re.Match) -> str:
        return _OPERATOR_REWRITES.get(match[0], match[0].replace("\n", r"\n"))

    try:
        tree = ast.parse(
            f"({re.sub(f'{_STRING}|[|~]', rewrite_token, source)})", mode="eval"
        )
    except SyntaxError:
        raise TemplateError(f"not an expression: {source.strip()}") from None
    return _translate_ast(tree.body)


def _translate_ast(tree: ast.expr) -> Node:
    """Translate supported Python AST expressions to template nodes, and reject all others."""
    match tree:
        case ast.Constant(str() | int() as value):
            return Node("constant", value=value)
        case ast.Name(name):
            return Node("name", value=name)
        case ast.Attribute(ast.Name(name), key) | ast.Subscript(
            ast.Name(name), ast.Constant(key)
        ):
            return Node("name", value=f"{name}.{key}")
        case ast.IfExp(test, then, otherwise):
            return Node(
                "if",
                (_translate_ast(test), _translate_ast(then), _translate_ast(otherwise)),
            )
        case ast.BinOp(value, ast.MatMult(), ast.Name(name)) if name in _FILTERS:
            return Node("call", (_translate_ast(value),), name)
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]):
            operands = [left, right]
        case ast.BoolOp(op, operands) | (ast.List(operands) as op):
            pass
        case ast.UnaryOp(op, operand):
            operands = [operand]
        case op:
            operands = []
    if type(op).__name__ not in _OPERATORS:
        raise TemplateError(f"not allowed: {ast.unparse(tree)}")
    return Node("call", tuple(map(_translate_ast, operands)), type(op).__name__)


def _output_node(expression: Node) -> Node:
    return Node("output", (expression,))


def _is_text(node: Node) -> bool:
    match node:
        case Node("constant", value=value):
            return isinstance(value, str)
        case Node("name", value=name):
            return name.startswith("message.")
        case Node("if", (_, *branches)):
            return all(map(_is_text, branches))
        case Node("call", operands, "Add"):
            return any(map(_is_text, operands))
    return node.value == "RShift" or node.value in _FILTERS.keys() - {"length"}


def _flatten_statements(statements: tuple[Node, ...]) -> tuple[Node, ...]:
    """Flatten nested blocks and merge adjacent text nodes."""
    merged: list[Node] = []
    for statement in statements:
        for node in statement.children if statement.kind == "block" else [statement]:
            if node.kind == "text" and merged and merged[-1].kind == "text":
                merged[-1] = Node("text", value=merged[-1].value + node.value)
            elif node != Node("text", value=""):
                merged.append(node)
    return tuple(merged)
